"""Ingest selection, full refresh and the approximate queries against plain-Python versions."""

import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from leadflow.plans import ingest

FOLDERS = ["sf0.001", "odd"]


def tables_of(folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(tables):
        pytest.skip("no such table folder")
    return tables


def load(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def tenants_by_slug(tables):
    out = {}
    for t in sorted(load(tables, "tenants"), key=lambda t: t["id"]):
        out.setdefault(t["client_slug"].strip(), t)
    return out


def utc(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def model_batches(tables, full_refresh=False, overlap=10):
    tenants = tenants_by_slug(tables)
    wm = {}
    if not full_refresh:
        for s in load(tables, "sync_state"):
            if s["entity"] == "leads" and s["watermark_updated_at"] is not None:
                wm[s["client_id"]] = utc(s["watermark_updated_at"])
    batches = {}
    for page in load(tables, "lead_pages"):
        t = tenants.get(page["client_slug"])
        if t is None or not t["is_enabled"]:
            continue
        for pos, rec in enumerate(page["leads"] or [], start=1):
            if rec is None:
                continue
            w = wm.get(t["id"])
            if w is not None:
                if rec["updated_at"] is None:
                    continue
                if datetime(1970, 1, 1) + timedelta(seconds=rec["updated_at"]) < w - timedelta(minutes=overlap):
                    continue
            batches.setdefault(t["id"], []).append((page, pos, rec, t))
    accepted = {}
    for tid, items in batches.items():
        slug = items[0][3]["client_slug"].strip()
        bad = any(
            (r["client_id"] is not None and r["client_id"] != tid) or (r["client_slug"] is not None and r["client_slug"] != slug)
            for _, _, r, _ in items
        )
        if not bad:
            accepted[tid] = [(p, pos, r) for p, pos, r, _ in items if r["id"] is not None and r["id"] > 0]
    return accepted


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_rows_match_model(spark, folder):
    tables = tables_of(folder)
    want = sorted(
        (tid, r["id"], r["updated_at"]) for tid, items in model_batches(tables).items() for _, _, r in items
    )
    rows = ingest.run_ingest(spark, tables, loaded_at="2026-08-01 00:00:00", write=False).rows
    got = sorted(
        (r.client_id, r.lead_id, int(r.updated_at.replace(tzinfo=timezone.utc).timestamp()) if r.updated_at else None)
        for r in rows.collect()
    )
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_full_refresh_picks_newest_record(spark, folder):
    tables = tables_of(folder)
    want = {}
    for tid, items in model_batches(tables, full_refresh=True).items():
        best = {}
        for page, pos, r in items:
            k = (r["updated_at"] is not None, r["updated_at"] or 0, page["landed_at"], page["page_id"], pos)
            if r["id"] not in best or k > best[r["id"]][0]:
                best[r["id"]] = (k, r)
        for lid, (_, r) in best.items():
            want[(tid, lid)] = r["updated_at"]
    rows = ingest.run_ingest(spark, tables, loaded_at="2026-08-01 00:00:00", full_refresh=True, write=False).rows
    got = {
        (r.client_id, r.lead_id): int(r.updated_at.replace(tzinfo=timezone.utc).timestamp()) if r.updated_at else None
        for r in rows.collect()
    }
    assert got == want

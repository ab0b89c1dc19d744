"""Folder loads and refresh history on made-up files and responses, with results worked out by hand."""

from datetime import datetime

import pytest

from leadflow.plans.dimensions import dimension_refresh_history
from leadflow.plans.folders import load_tenant_folders
from leadflow.schemas import REQUIRED_COLUMNS


def csv_text(kind, *rows):
    lines = [";".join(REQUIRED_COLUMNS[kind])] + [";".join(str(row.get(c, "")) for c in REQUIRED_COLUMNS[kind]) for row in rows]
    return "﻿" + "\r\n".join(lines) + "\r\n"


def reason(client, slug, number, name):
    return {"client_id": client, "client_slug": slug, "loss_reason_id": number, "loss_reason_name": name}


def lead(slug, number, updated="2025-03-01 10:00:00"):
    return {"client_slug": slug, "id": number, "name": "made up", "updated_dt": updated}


@pytest.fixture()
def tables(spark, out_dir):
    files = [
        # north: everything loads; its second reasons file replaces the first.
        (1, "north", "leads_csv", csv_text("leads_csv", lead("north", 5), lead("north", "x"), lead("", 6, "2025-03-02 10:00:00"))),
        (2, "north", "reasons_csv", csv_text("reasons_csv", reason(1, "north", 1, "old"))),
        (3, "north", "reasons_csv", csv_text("reasons_csv", reason(1, "north", 1, "new"), reason(1, "north", 2, "more"))),
        # south: a malformed dictionary stops the folder before its leads.
        (4, "south", "leads_csv", csv_text("leads_csv", lead("south", 7))),
        (5, "south", "statuses_csv", csv_text("statuses_csv", {"client_id": 2, "client_slug": "south", "pipeline_id": "p", "status_id": 1})),
        (6, "south", "reasons_csv", csv_text("reasons_csv", reason(2, "south", 1, "dear"))),
        # east: its leads are another tenant's.  west: no such tenant.  far: nothing in it, then a missing column.
        (7, "east", "leads_csv", csv_text("leads_csv", lead("north", 8))),
        (8, "west", "reasons_csv", "a;b\r\n1;2\r\n"),
        (9, "far", "reasons_csv", csv_text("reasons_csv")),
        (10, "far", "statuses_csv", "a;b\r\n1;2\r\n"),
    ]
    tenants = [(1, " north ", True, None), (2, "south", True, None), (3, "east", True, None), (4, "far", True, None)]
    spark.createDataFrame(tenants, "id long, client_slug string, is_enabled boolean, timezone string").write.parquet(f"{out_dir}/tenants.parquet")
    spark.createDataFrame([(i, s, f"{s}/{i}.csv", k, b) for i, s, k, b in files], "file_id long, client_slug string, path string, kind string, body string").write.parquet(
        f"{out_dir}/landed_files.parquet")
    return out_dir


def test_refresh_history_logs_each_response_once(spark, out_dir):
    item = "array<struct<id bigint, name string, sort int, created_at bigint, updated_at bigint>>"
    day = [datetime(2025, 1, d) for d in range(1, 5)]
    reasons = [(1, "north", day[0], []), (2, "north", day[1], [(1, "a", None, None, None)]), (3, "north", day[2], None), (4, "lost", day[2], [])]
    status = "array<struct<id bigint, name string, sort int, is_final boolean, is_won boolean, is_lost boolean>>"
    pipelines = f"array<struct<id bigint, name string, sort int, _embedded struct<statuses {status}>>>".replace("statuses ", "statuses: ")
    spark.createDataFrame([(1, "north ", False, None)], "id long, client_slug string, is_enabled boolean, timezone string").write.parquet(f"{out_dir}/tenants.parquet")
    spark.createDataFrame(reasons, f"snapshot_id long, client_slug string, landed_at timestamp, loss_reasons {item}").write.parquet(f"{out_dir}/reason_payloads.parquet")
    spark.createDataFrame([(1, "north", day[3], [(9, "p", 1, ([(142, "won", 1, None, None, None), (5, "new", 2, None, None, None)],))])],
                          f"snapshot_id long, client_slug string, landed_at timestamp, pipelines {pipelines}").write.parquet(f"{out_dir}/pipeline_payloads.parquet")
    expected = {
        (1, "loss_reasons", 1, day[0], "refused", 0, None),
        (1, "loss_reasons", 2, day[1], "replace", 1, day[1]),
        (1, "loss_reasons", 3, day[2], "refused", 0, day[1]),
        (1, "statuses", 1, day[3], "replace", 2, day[3]),
    }
    for _ in range(2):
        rows = dimension_refresh_history(spark, out_dir, f"{out_dir}/out").collect()
        assert len(rows) == 4 and {tuple(r) for r in rows} == expected

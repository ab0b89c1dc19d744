"""The worked report day: one tenant, two configured pipelines, report date 2024-01-15."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from leadflow.operators import reports as R
from leadflow.operators.versions import latest_versions, merge_into_snapshot
from leadflow.plans import reports
from leadflow.schemas import FACT_SCHEMA

FACT = ", ".join(f"{c} {t}" for c, t in FACT_SCHEMA)


def fact(lead_id, version, created, closed, status, price, reason, source, loaded="2024-01-16 00:00:00"):
    values = {c: None for c, _ in FACT_SCHEMA}
    values.update(
        client_id=1, client_slug="t", lead_id=lead_id, pipeline_id=100, status_id=status, price=price,
        loss_reason_id=reason, source=source, is_deleted=0,
        version=datetime.fromisoformat(version), etl_loaded_at=datetime.fromisoformat(loaded),
        created_at=datetime.fromisoformat(created), closed_at=datetime.fromisoformat(closed),
    )
    return tuple(values[c] for c, _ in FACT_SCHEMA)


# Made-up lead versions of one tenant for one report day.
ROWS = [
    fact(1, "2024-01-15 08:00:00", "2024-01-14 19:00:00", "2024-01-15 08:00:00", 143, 900, 1, "web"),
    fact(1, "2024-01-15 09:00:00", "2024-01-14 19:00:00", "2024-01-15 09:00:00", 142, 1000, None, "web"),
    fact(2, "2024-01-15 10:00:00", "2024-01-14 18:59:59", "2024-01-15 10:00:00", 143, 500, 1, "web"),
    fact(3, "2024-01-15 11:00:00", "2024-01-15 01:00:00", "2024-01-15 11:00:00", 143, 0, 0, "call"),
    fact(4, "2024-01-15 12:00:00", "2024-01-15 02:00:00", "2024-01-15 12:00:00", 143, None, 9, None),
    fact(5, "2024-01-15 19:00:00", "2024-01-15 03:00:00", "2024-01-15 19:00:00", 142, 700, None, "web"),
    fact(6, "2024-01-15 13:00:00", "2024-01-10 00:00:00", "2024-01-15 13:00:00", 142, -5, None, "call"),
]
DAY = date(2024, 1, 15)


@pytest.fixture()
def leads(spark):
    facts = spark.createDataFrame(ROWS, FACT)
    tenants = spark.createDataFrame([(1, "t", True, None)], "id bigint, client_slug string, is_enabled boolean, timezone string")
    settings = spark.createDataFrame([], "client_id bigint, site_marker string, won_status_id bigint, lost_status_id bigint")
    pipes = spark.createDataFrame([(1, 100), (1, 200)], "client_id bigint, pipeline_id bigint")
    return R.report_leads(latest_versions(facts), tenants, settings, pipes), pipes


def test_inbound(leads):
    df, _ = leads
    got = {(r.pipeline_id, r.source, r.cnt, r["rank"]) for r in R.inbound_by_source(df, DAY, DAY).collect()}
    assert got == {(100, "web", 2, 1), (100, "call", 1, 2)}


def test_sales_and_lost(leads):
    df, pipes = leads
    spine = R.day_spine(pipes, DAY, DAY)
    closing = R.closing_measures(df, DAY, DAY)
    sales = {r.pipeline_id: tuple(r)[3:] for r in R.fill_spine(spine, closing, ["won_cnt", "won_sum", "lost_cnt"]).collect()}
    lost = {r.pipeline_id: tuple(r)[3:] for r in R.fill_spine(spine, closing, ["lost_sum", "lost_budget_unknown_cnt"]).collect()}
    assert sales == {100: (2, 1000, 3), 200: (0, 0, 0)}
    assert lost == {100: (500, 2), 200: (0, 0)}


def test_loss_reasons(spark, leads):
    df, _ = leads
    dictionary = spark.createDataFrame([(1, 1, "Price")], "client_id bigint, loss_reason_id bigint, reason_name string")
    rows = sorted(R.loss_reasons(df, dictionary, DAY, DAY).collect(), key=lambda r: r["rank"])
    assert [(r.reason, r.cnt, r.sum_price) for r in rows] == [
        ("Price", 1, 500), ("Причина не найдена в справочнике", 1, 0), ("Причины отказов не заполнены", 1, 0)
    ]


def test_totals(leads):
    df, pipes = leads
    spine = R.day_spine(pipes, DAY, DAY)
    out = R.totals(spine, R.inbound_by_source(df, DAY, DAY), R.closing_measures(df, DAY, DAY)).collect()
    total = [r for r in out if r.is_total][0]
    assert (total.inbound, total.won_cnt, total.won_sum, total.lost_cnt, total.lost_sum, total.lost_budget_unknown_cnt) == (
        3, 2, 1000, 3, 500, 2
    )
    assert len(out) == 3


def test_replay_leaves_current_versions_unchanged(spark):
    facts = spark.createDataFrame(ROWS, FACT)
    once = latest_versions(facts).collect()
    twice = latest_versions(facts.unionByName(facts)).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))
    merged = merge_into_snapshot(latest_versions(facts), facts).collect()
    assert sorted(map(tuple, merged)) == sorted(map(tuple, once))


def test_an_empty_range_has_no_days(spark, data_dir):
    assert reports.report_sales(spark, data_dir, date_from="2030-01-01").count() == 0


def test_report_text_names_every_pipeline(spark, data_dir):
    rows = reports.daily_report(spark, data_dir).collect()
    assert rows
    for r in rows:
        lines = r.text.split("\n")
        assert lines[0] == str(r.report_date)
        assert lines[-1].startswith("All pipelines: new ")
        assert all("; won " in x and "; lost " in x for x in lines[1:])


def test_yesterday_is_the_tenants_own(spark):
    # Made-up tenants on both sides of midnight.
    tenants = spark.createDataFrame([(1, "Asia/Tokyo"), (2, "America/New_York"), (3, None)], "id bigint, timezone string")
    got = {r.client_id: r.yesterday for r in reports.tenant_yesterdays(tenants, "2024-01-15 18:30:00").collect()}
    assert got == {1: date(2024, 1, 15), 2: date(2024, 1, 14), 3: date(2024, 1, 14)}


def test_backfill_again_drops_days_without_leads(spark, data_dir, out_dir):
    tables = f"{out_dir}/tables"
    for name in ("report_pipelines", "tenants", "tenant_settings", "reason_payloads"):
        reports.read_table(spark, data_dir, name).write.parquet(f"{tables}/{name}.parquet")
    facts = reports.read_table(spark, data_dir, "lead_facts").where("created_at is not null")
    facts = facts.orderBy(F.desc("created_at"), "client_id", "lead_id").limit(30)
    facts.write.parquet(f"{tables}/lead_facts.parquet")
    assert reports.backfill_daily_reports(spark, tables, f"{out_dir}/reports").count() > 0
    facts.limit(0).write.mode("overwrite").parquet(f"{tables}/lead_facts.parquet")
    assert reports.backfill_daily_reports(spark, tables, f"{out_dir}/reports").count() == 0


def test_backfill_keeps_successive_days_in_one_file(spark, out_dir):
    # Made-up tables of one tenant with leads on some days of a week.
    tables = {
        "lead_facts": (ROWS, FACT),
        "tenants": ([(1, "t", True, None)], "id bigint, client_slug string, is_enabled boolean, timezone string"),
        "tenant_settings": ([], "client_id bigint, won_status_id bigint, lost_status_id bigint"),
        "report_pipelines": ([(1, 100), (1, 200)], "client_id bigint, pipeline_id bigint"),
        "reason_payloads": (
            [], "client_slug string, landed_at timestamp, snapshot_id bigint, loss_reasons array<struct<id: bigint, name: string>>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{out_dir}/tables/{name}.parquet")
    written = reports.backfill_daily_reports(spark, f"{out_dir}/tables", f"{out_dir}/reports")
    assert written.select("report_date").distinct().count() == 7
    assert written.count() == 7 * 3
    for name in ("inbound_by_source", "sales", "lost_revenue", "loss_reasons", "totals"):
        files = spark.read.parquet(f"{out_dir}/reports/{name}/version=0").inputFiles()
        assert len(files) == 1 and "/client_id=1/" in files[0]

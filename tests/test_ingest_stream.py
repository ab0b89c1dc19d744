"""Ingest and stream invariants on the small tables."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadflow.sources.tables import read_table
from leadflow.streaming.leads import page_stream
from leadflow.plans import ingest
from leadflow.schemas import FACT_COLUMNS
from leadflow.sources.tables import read_table
from leadflow.streaming import leads as streams


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


def test_stream_equals_batch_and_survives_restart(spark, data_dir, out_dir):
    out = streams.run_stream_leads(spark, data_dir, out_dir=out_dir)
    first = rows_of(streams.current_leads(spark, out))
    streams.run_stream_leads(spark, data_dir, out_dir=out_dir)
    assert rows_of(streams.current_leads(spark, out)) == first

    pages = read_table(spark, data_dir, "lead_pages")
    facts = streams.landed_fact_rows(
        streams.accepted_page_records(pages, read_table(spark, data_dir, "tenants"), read_table(spark, data_dir, "tenant_settings"))
    )
    w = Window.partitionBy("client_id", "lead_id").orderBy(*[F.col(c).desc_nulls_last() for c in streams.STREAM_ORDER])
    batch = facts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    assert rows_of(batch) == first


def test_ingest_refuses_foreign_batches_and_repeats_stably(spark, data_dir, out_dir):
    run = ingest.run_ingest(spark, data_dir, loaded_at="2026-08-01 00:00:00", out_dir=out_dir)
    refused = {r.tenant_id for r in run.flags.where("refused").collect()}
    loaded = {r.client_id for r in run.rows.select("client_id").distinct().collect()}
    assert not refused & loaded
    again = ingest.run_ingest(spark, data_dir, loaded_at="2026-08-01 00:00:00", write=False)
    assert rows_of(again.rows) == rows_of(run.rows)
    state = {(r.client_id, r.entity): r for r in spark.read.parquet(os.path.join(out_dir, "sync_state")).collect()}
    for cid in loaded:
        assert state[(cid, "leads")].last_error is None


def test_full_refresh_has_one_row_per_lead(spark, data_dir):
    rows = ingest.run_ingest(spark, data_dir, loaded_at="2026-08-01 00:00:00", full_refresh=True, write=False).rows
    assert rows.count() == rows.select("client_id", "lead_id").distinct().count()


def test_negative_overlap_is_refused(spark, data_dir):
    try:
        ingest.plan_increment(spark, data_dir, overlap_minutes=-1)
    except ValueError:
        return
    raise AssertionError("a negative overlap must be an error")


def test_page_stream_reads_all_part_files(spark, data_dir, out_dir):
    pages = read_table(spark, data_dir, "lead_pages")
    pages.repartition(5).write.parquet(f"{out_dir}/lead_pages.parquet")
    stream = page_stream(spark, out_dir).select("page_id").writeStream.trigger(availableNow=True)
    query = stream.option("checkpointLocation", f"{out_dir}/state").format("parquet").start(f"{out_dir}/seen")
    query.awaitTermination()
    assert spark.read.parquet(f"{out_dir}/seen").count() == pages.count() > 0


def test_second_run_goes_on_from_the_saved_state(spark, data_dir, out_dir):
    first = ingest.run_ingest(spark, data_dir, loaded_at="2026-08-01 00:00:00", out_dir=out_dir)
    saved = {tuple(r) for r in first.state_after.collect()}
    second = ingest.run_ingest(spark, data_dir, loaded_at="2026-08-02 00:00:00", out_dir=out_dir)
    assert {tuple(r) for r in second.state_before.collect()} == saved
    lower = {r.client_id: r.watermark_updated_at - timedelta(minutes=10)
             for r in second.state_before.where("entity = 'leads' and watermark_updated_at is not null").collect()}
    assert all(r.updated_at >= lower[r.client_id] for r in second.rows.select("client_id", "updated_at").collect())


def test_inbound_counts_survive_stops_between_writes(spark, data_dir, out_dir, monkeypatch):
    tables = f"{out_dir}/tables"
    for name in ("tenants", "tenant_settings"):
        read_table(spark, data_dir, name).write.parquet(f"{tables}/{name}.parquet")
    pages = read_table(spark, data_dir, "lead_pages").where("page_id % 32 = 0")
    pages.repartition(2, "page_id").write.parquet(f"{tables}/lead_pages.parquet")
    want = {tuple(r) for r in streams.stream_inbound_counts(spark, tables, f"{out_dir}/whole").collect()}

    write = streams.write_batch

    def write_and_stop(*args):
        write(*args)
        raise RuntimeError("stopped after a write")

    def stop_at_counts(rows, path, epoch_id):
        if path.endswith("count_changes"):
            write_and_stop(rows, path, epoch_id)
        write(rows, path, epoch_id)

    # The first batch stops after its records, then after its changes, and then runs through.
    for writer in (write_and_stop, stop_at_counts):
        monkeypatch.setattr(streams, "write_batch", writer)
        with pytest.raises(Exception, match="stopped"):
            streams.stream_inbound_counts(spark, tables, f"{out_dir}/stopped", max_files_per_trigger=1)
    monkeypatch.setattr(streams, "write_batch", write)
    got = streams.stream_inbound_counts(spark, tables, f"{out_dir}/stopped", max_files_per_trigger=1)
    assert {tuple(r) for r in got.collect()} == want != set()

"""Watermark transitions of the incremental lead load."""

from datetime import datetime

# Made-up sync-state rows and run times.
STATE = "client_id bigint, entity string, watermark_updated_at timestamp, last_success_at timestamp, last_error string"
WM = datetime(2026, 3, 29, 9, 6, 31)
RUN = datetime(2026, 3, 29, 12, 0, 0)


def leads_row(df, cid):
    return [r for r in df.collect() if r.client_id == cid and r.entity == "leads"][0]


def test_snapshot_of_an_empty_log(spark, data_dir, out_dir):
    from leadflow.plans.ingest import latest_lead_version
    from leadflow.sources.tables import read_table

    read_table(spark, data_dir, "lead_facts").limit(0).write.parquet(f"{out_dir}/lead_facts.parquet")
    assert latest_lead_version(spark, out_dir, f"{out_dir}/out").count() == 0

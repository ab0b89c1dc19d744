"""Landed pages are dealt evenly to tasks, however full the pages of each file are."""

import os
import shutil

from pyspark.sql import functions as F

from leadflow.plans import records
from leadflow.sources.tables import read_table
from leadflow.streaming import leads as streams

FILES = 16
FULL_PAGES = 64


def land_uneven_files(spark, data_dir, out_dir):
    """Made-up pages in several files: 64 pages of 20 leads in the first file, one page of one lead in each other."""
    tenant = read_table(spark, data_dir, "tenants").where("is_enabled").orderBy("id").first()
    schema = read_table(spark, data_dir, "lead_pages").schema
    landed = read_table(spark, data_dir, "lead_pages").agg(F.max("landed_at")).first()[0]
    path = os.path.join(out_dir, "lead_pages.parquet")

    def page(number, size):
        leads = [{"id": number * 100 + k, "name": f"Lead {k}"} for k in range(1, size + 1)]
        return dict.fromkeys(schema.names) | {
            "page_id": number, "client_slug": tenant.client_slug.strip(), "page_no": 1, "landed_at": landed, "leads": leads}

    full = [page(n, 20) for n in range(1, FULL_PAGES + 1)]
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(path)
    rest = [page(FULL_PAGES + n, 1) for n in range(1, FILES)]
    spark.createDataFrame(rest, schema).repartition(FILES - 1, "page_id").write.mode("append").parquet(path)
    for name in ("tenants", "tenant_settings"):
        shutil.copy(os.path.join(data_dir, f"{name}.parquet"), out_dir)


def largest_share(rows, task):
    counts = [r["count"] for r in rows.groupBy(task.alias("task")).count().collect()]
    assert sum(counts) == FULL_PAGES * 20 + FILES - 1
    return max(counts) / sum(counts)


def test_flat_leads_are_dealt_evenly(spark, data_dir, out_dir):
    land_uneven_files(spark, data_dir, out_dir)
    assert largest_share(records.flat_leads(spark, out_dir), F.spark_partition_id()) < 0.3


def test_streamed_leads_are_dealt_evenly(spark, data_dir, out_dir):
    land_uneven_files(spark, data_dir, out_dir)
    out = streams.run_stream_leads(spark, out_dir, f"{out_dir}/stream")
    assert largest_share(spark.read.parquet(f"{out}/fact_log"), F.input_file_name()) < 0.3

"""Lead pages ingested as a restartable Structured Streaming query.

Landed page files are read with the file stream source; every micro-batch goes
through ``foreachBatch``:

* a batch writes only folders of its own, ``epoch=<id>``, and reads only those of earlier
  batches, so a batch that runs again after a stop gives the same rows in the same place;
* the current-lead table gets a new version when all landed pages are through: the last
  version merged with the fact rows of later batches;
* watermarks and inbound counts are summed up from the batches when they are read.

The stream checkpoint records which files were processed, so a restart neither
loses nor re-applies pages; repeated pages and records are absorbed by the order
(version, load time, page, position) that picks a lead's current row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.operators import ingest as I
from leadflow.operators.flatten import flatten_records, to_fact_columns
from leadflow.schemas import FACT_COLUMNS
from leadflow.session import checkpoint_root, new_work_dir, use_utc
from leadflow.sinks.versions import read_last_version, write_new_version
from leadflow.sources.pages import epoch_instant, scan_lead_pages
from leadflow.sources.tables import deal_pages, read_table

STREAM_ORDER = ["version", "etl_loaded_at", "_page_id", "_position"]


def page_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed page table of tables_dir, one file or a folder of files, as a streaming DataFrame."""
    schema = read_table(spark, tables_dir, "lead_pages").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern, as a plain path would have to be a folder; it matches this one name only.
    return reader.parquet(f"{tables_dir.rstrip('/')}/lead_pages.parque[t]")


def write_batch(rows: DataFrame, path: str, epoch_id: int) -> None:
    """Store a micro-batch's rows; a repeated batch replaces what its first attempt wrote."""
    rows.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")


def newest(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row of each key that is greatest by ``order``."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def accepted_page_records(pages: DataFrame, tenants: DataFrame, settings: DataFrame) -> DataFrame:
    """Records with id > 0 of pages whose tenant is known and enabled and whose records are all its own."""
    records = I.tenant_records(scan_lead_pages(pages), tenants, settings)
    runnable = records.where(F.col("tenant_id").isNotNull() & F.col("tenant_enabled"))
    mismatch = (F.col("record_client_id").isNotNull() & (F.col("record_client_id") != F.col("tenant_id"))) | (
        F.col("record_client_slug").isNotNull() & (F.col("record_client_slug") != F.col("tenant_slug"))
    )
    bad_pages = runnable.where(mismatch).select("page_id").distinct()
    return runnable.join(bad_pages, "page_id", "left_anti").where(F.col("id") > 0)


def landed_fact_rows(records: DataFrame) -> DataFrame:
    """Fact rows whose load time is the page's landing time, plus page and position for tie-breaks."""
    flat = flatten_records(records).withColumns({"_page_id": F.col("page_id"), "_position": F.col("position")})
    return to_fact_columns(flat, F.col("landed_at"), extra=["_page_id", "_position"])


def run_stream_leads(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Run the stream until every landed page is processed; returns the output folder."""
    use_utc(spark)
    checkpoint_root(spark)
    out_dir = out_dir or new_work_dir(spark, "stream_leads")
    checkpoint_dir = checkpoint_dir or f"{out_dir}/_checkpoint"
    tenants = read_table(spark, tables_dir, "tenants")
    settings = read_table(spark, tables_dir, "tenant_settings")

    def process(batch: DataFrame, epoch_id: int) -> None:
        fact = landed_fact_rows(accepted_page_records(deal_pages(batch), tenants, settings))
        write_batch(fact, f"{out_dir}/fact_log", epoch_id)
        written = spark.read.parquet(f"{out_dir}/fact_log/epoch={epoch_id}")
        loaded = written.groupBy("client_id").agg(F.max("updated_at").alias("watermark_updated_at"))
        write_batch(loaded.where(F.col("watermark_updated_at").isNotNull()), f"{out_dir}/watermarks", epoch_id)

    query = (
        page_stream(spark, tables_dir, max_files_per_trigger)
        .writeStream.trigger(availableNow=True)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process)
        .start()
    )
    query.awaitTermination()
    merge_current_leads(spark, out_dir)
    return out_dir


def merge_current_leads(spark: SparkSession, out_dir: str) -> None:
    """Bring the current-lead table up to the fact log; merging a batch twice changes nothing."""
    rows = spark.read.parquet(f"{out_dir}/fact_log")
    old = read_last_version(spark, f"{out_dir}/current_leads", rows.schema)
    if old is not None:
        merged = old.agg(F.coalesce(F.max("epoch"), F.lit(-1))).first()[0]
        rows = rows.where(F.col("epoch") > merged)
        if rows.isEmpty():
            return
        rows = old.unionByName(rows)
    write_new_version(newest(rows, ["client_id", "lead_id"], STREAM_ORDER), f"{out_dir}/current_leads", ["client_id"])


def current_leads(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-lead table that the stream keeps in ``out_dir``."""
    schema = spark.read.parquet(f"{out_dir}/fact_log").schema
    return read_last_version(spark, f"{out_dir}/current_leads", schema).select(*FACT_COLUMNS)


def watermarks(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per tenant, the greatest updated_at that the stream has loaded."""
    batches = spark.read.parquet(f"{out_dir}/watermarks")
    return batches.groupBy("client_id").agg(F.max("watermark_updated_at").alias("watermark_updated_at"))


def stream_leads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream every landed page into the fact log and the current-lead table; returns that table."""
    return current_leads(spark, run_stream_leads(spark, tables_dir, out_dir))


# Order that picks a lead's current record: newest change, then latest landing, page, position.
RECORD_ORDER = ["updated_at", "landed_at", "page_id", "position"]


COUNT_KEY = ["client_id", "pipeline_id", "created_date", "source"]


def run_stream_inbound_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Keep inbound counts per tenant, pipeline, local creation day and source while pages stream in.

    Each micro-batch stores the attributed newest record of every lead in it.  Compared
    with the earlier batches, a lead whose current record changes gives -1 for its old
    group and +1 for its new one.  The counts are the sums of these changes, so a newer
    version moves a lead between groups and repeated pages change nothing.
    """
    from leadflow.functions.times import local_date

    use_utc(spark)
    checkpoint_root(spark)
    out_dir = out_dir or new_work_dir(spark, "stream_inbound")
    checkpoint_dir = checkpoint_dir or f"{out_dir}/_checkpoint"
    records_path = f"{out_dir}/lead_records"
    tenants = read_table(spark, tables_dir, "tenants")
    settings = read_table(spark, tables_dir, "tenant_settings")
    key = ["client_id", "id"]

    def process(batch: DataFrame, epoch_id: int) -> None:
        records = I.tenant_records(scan_lead_pages(deal_pages(batch)), tenants, settings)
        known = records.where(F.col("tenant_id").isNotNull() & (F.col("id") > 0))
        flat = flatten_records(known).select(
            F.col("tenant_id").alias("client_id"), "id", "updated_at", "landed_at", "page_id", "position",
            "pipeline_id", "source",
            local_date(epoch_instant(F.col("created_at")), F.col("tenant_tz")).alias("created_date"),
        )
        write_batch(newest(flat, key, RECORD_ORDER), records_path, epoch_id)
        log = spark.read.parquet(records_path)
        new = log.where(F.col("epoch") == epoch_id)
        earlier = log.where(F.col("epoch") < epoch_id).join(new.select(*key), key, "left_semi")
        old = newest(earlier, key, RECORD_ORDER)
        now = newest(old.unionByName(new), key, RECORD_ORDER)
        moves = old.withColumn("change", F.lit(-1)).unionByName(now.withColumn("change", F.lit(1)))
        changes = moves.where(F.col("source") != "").groupBy(*COUNT_KEY).agg(F.sum("change").alias("change"))
        write_batch(changes.where(F.col("change") != 0), f"{out_dir}/count_changes", epoch_id)

    query = (
        page_stream(spark, tables_dir, max_files_per_trigger)
        .writeStream.trigger(availableNow=True)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process)
        .start()
    )
    query.awaitTermination()
    return out_dir


def stream_inbound_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the inbound-count stream over every landed page; returns the counts."""
    out = run_stream_inbound_counts(spark, tables_dir, out_dir, max_files_per_trigger=max_files_per_trigger)
    counts = spark.read.parquet(f"{out}/count_changes").groupBy(*COUNT_KEY).agg(F.sum("change").alias("cnt"))
    return counts.where(F.col("cnt") > 0)

"""Loading what earlier single-tenant runs left in each tenant's folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.config import FACT_TABLE
from leadflow.operators import sync as S
from leadflow.plans import files as P
from leadflow.plans.ingest import default_load_time
from leadflow.schemas import REASON_DIM_COLUMNS, STATUS_DIM_COLUMNS
from leadflow.session import materialize, new_work_dir, stored
from leadflow.sinks.tables import append, overwrite_partitions
from leadflow.sinks.versions import read_last_version, write_new_version
from leadflow.sources.tables import read_table

#: Dictionaries come before the leads that refer to them.
LOAD_ORDER = ["reasons_csv", "statuses_csv", "leads_csv"]
STATE_SCHEMA = "client_id bigint, entity string, watermark_updated_at timestamp, last_success_at timestamp, last_error string"


def check_files(spark: SparkSession, tables_dir: str, readable: DataFrame) -> DataFrame:
    """Every CSV file with its tenant, outcome and the reason of a refusal.

    ``readable`` has the file_id of dictionary files whose values can all be typed.  A folder stops
    at its first refused file in load order; the files after it are skipped.
    """
    contract = P.check_batch_contract(spark, tables_dir).select("file_id", "kind", "missing", "data_rows")
    tenant = P.check_tenant_lenient(spark, tables_dir).select("file_id", "client_id", "ok")
    folders = read_table(spark, tables_dir, "landed_files").select("file_id", "client_slug")
    checked = contract.join(tenant, "file_id").join(folders, "file_id").join(readable.withColumn("typed", F.lit(True)), "file_id", "left")
    reason = (
        F.when(F.col("client_id").isNull(), "no tenant")
        .when(F.size("missing") > 0, "missing columns")
        .when(F.col("data_rows") == 0, "no rows")
        .when(~F.col("ok"), "foreign tenant")
        .when((F.col("kind") != "leads_csv") & F.col("typed").isNull(), "bad value")
    )
    place = F.array_position(F.array(*map(F.lit, LOAD_ORDER)), F.col("kind"))
    before = Window.partitionBy("client_slug").orderBy(place, "file_id").rowsBetween(Window.unboundedPreceding, -1)
    stopped = F.coalesce(F.max(F.col("reason").isNotNull()).over(before), F.lit(False))
    outcome = F.when(F.col("stopped"), "skipped").when(F.col("reason").isNotNull(), "refused").otherwise("loaded")
    return checked.withColumn("reason", reason).withColumn("stopped", stopped).select(
        "file_id", "client_id", "kind", outcome.alias("outcome"), F.when(~F.col("stopped"), F.col("reason")).alias("reason"), "data_rows")


def replace_dimension(rows: DataFrame, loaded: DataFrame, columns: list[str], path: str) -> None:
    """Replace the rows of the loaded tenants in a dimension; of a tenant's files the last one stays."""
    last = loaded.groupBy("client_id").agg(F.max("file_id").alias("file_id"))
    kept = rows.drop("client_id").join(last, "file_id").select(*columns)
    overwrite_partitions(kept, path, ["client_id"])


def load_tenant_folders(
    spark: SparkSession, tables_dir: str, loaded_at: datetime | str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Load each folder's dictionaries and then its leads; says for every file what became of it.

    Refused files go to the table ``quarantine`` with their text, and their reason becomes the
    tenant's last error.  The watermark moves after the fact rows are written.
    """
    loaded_at = loaded_at or default_load_time(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "folders")
    reasons = materialize(P.project_loss_reasons_dim(spark, tables_dir))
    statuses = materialize(P.project_statuses_dim(spark, tables_dir, loaded_at))
    typed = reasons.select("file_id").union(statuses.select("file_id")).distinct()
    checked = stored(check_files(spark, tables_dir, typed), "folder-files")
    loaded = checked.where("outcome = 'loaded'")
    refused = checked.where("outcome = 'refused'")
    files = read_table(spark, tables_dir, "landed_files")
    append(files.join(refused.select("file_id", "reason"), "file_id"), f"{out_dir}/quarantine")

    replace_dimension(reasons, loaded.where("kind = 'reasons_csv'"), REASON_DIM_COLUMNS, f"{out_dir}/loss_reasons_dim")
    replace_dimension(statuses, loaded.where("kind = 'statuses_csv'"), STATUS_DIM_COLUMNS, f"{out_dir}/statuses_dim")
    lead_files = loaded.where("kind = 'leads_csv'").select("file_id", F.col("client_id").alias("tenant_id"))
    facts = stored(P.csv_fact_rows(files.where("kind = 'leads_csv'"), lead_files, F.lit(loaded_at).cast("timestamp")), "folder-leads")
    append(facts.drop("file_id"), f"{out_dir}/{FACT_TABLE}", ["client_id"])

    state = read_last_version(spark, f"{out_dir}/sync_state")
    state = spark.createDataFrame([], STATE_SCHEMA) if state is None else state
    latest = lead_files.join(P.batch_max_updated(spark, tables_dir), "file_id").groupBy(F.col("tenant_id").alias("client_id")).agg(
        F.max("max_updated").alias("max_updated"))
    state = S.commit_watermarks(state, latest, loaded_at, full_refresh=False)
    errors = refused.where("client_id IS NOT NULL").select("client_id", "reason")
    write_new_version(S.upsert_leads_rows(state, errors, {"last_error": F.col("reason")}), f"{out_dir}/sync_state")

    counts = facts.groupBy("file_id").agg(F.count("*").alias("lead_rows"))
    written = F.when(F.col("kind") == "leads_csv", F.coalesce("lead_rows", F.lit(0))).otherwise(F.col("data_rows"))
    rows = F.when(F.col("outcome") == "loaded", written).otherwise(F.lit(0)).alias("rows")
    return checked.join(counts, "file_id", "left").select("file_id", "client_id", "kind", "outcome", "reason", rows)

"""Dictionary jobs: unnest landed responses, refresh the dimensions, track changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.config import ENTITY_REASONS, ENTITY_STATUSES
from leadflow.operators import dimensions as D
from leadflow.operators.quality import assert_single_tenant
from leadflow.plans.reports import current_leads
from leadflow.session import materialize, new_work_dir, use_utc
from leadflow.sinks.tables import overwrite_partitions
from leadflow.sources.tables import read_table


def _tenants(spark: SparkSession, tables_dir: str, tenant_ids: DataFrame | None) -> DataFrame:
    """The tenant registry, optionally restricted to the ids in tenant_ids (column client_id)."""
    tenants = read_table(spark, tables_dir, "tenants")
    if tenant_ids is None:
        return tenants
    return tenants.join(tenant_ids.select(F.col("client_id").alias("id")), "id", "left_semi")


def _payloads(spark: SparkSession, tables_dir: str, name: str, tenant_ids: DataFrame | None = None) -> DataFrame:
    use_utc(spark)
    return D.with_payload_tenant(read_table(spark, tables_dir, name), _tenants(spark, tables_dir, tenant_ids))


def extract_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.extract_statuses(_payloads(spark, tables_dir, "pipeline_payloads"))


def extract_loss_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.extract_loss_reasons(_payloads(spark, tables_dir, "reason_payloads"))


def status_dimension(spark: SparkSession, tables_dir: str, tenant_ids: DataFrame | None = None) -> DataFrame:
    payloads = _payloads(spark, tables_dir, "pipeline_payloads", tenant_ids)
    items = D.extract_statuses(payloads)
    return D.status_dimension(D.latest_nonempty(items, payloads))


def reason_dimension(spark: SparkSession, tables_dir: str, tenant_ids: DataFrame | None = None) -> DataFrame:
    payloads = _payloads(spark, tables_dir, "reason_payloads", tenant_ids)
    items = D.extract_loss_reasons(payloads)
    return D.reason_dimension(D.latest_nonempty(items, payloads))


def _write_dimension(spark: SparkSession, dim: DataFrame, tenants: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Validate, then overwrite only the refreshed tenants' partitions of a dimension."""
    dim = dim.where(F.col("client_id").isNotNull()).persist()
    assert_single_tenant(dim, tenants)
    path = f"{out_dir or new_work_dir(spark, 'dimensions')}/{name}"
    if not dim.isEmpty():
        overwrite_partitions(dim, path, ["client_id"])
    written = spark.read.parquet(path) if not dim.isEmpty() else dim
    dim.unpersist()
    return written


def refresh_statuses(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, tenant_ids: DataFrame | None = None
) -> DataFrame:
    """Each known tenant's status dimension replaced by its latest non-empty response."""
    dim = status_dimension(spark, tables_dir, tenant_ids)
    written = _write_dimension(spark, dim, _tenants(spark, tables_dir, tenant_ids), out_dir, "statuses_dim")
    return written.select(
        F.col("client_id").cast("bigint"), "client_slug", "pipeline_id", "pipeline_name", "status_id",
        "status_name", "sort", "is_final", "is_won", "is_lost", "updated_at",
    )


def refresh_loss_reasons(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, tenant_ids: DataFrame | None = None
) -> DataFrame:
    """Each known tenant's loss reason dimension replaced by its latest non-empty response."""
    dim = reason_dimension(spark, tables_dir, tenant_ids)
    written = _write_dimension(spark, dim, _tenants(spark, tables_dir, tenant_ids), out_dir, "loss_reasons_dim")
    return written.select(
        F.col("client_id").cast("bigint"), "client_slug", "loss_reason_id", "loss_reason_name", "created_at",
        "updated_at", "sort",
    )


def _refresh_outcome(payloads: DataFrame, items: DataFrame, dim: DataFrame, prefix: str) -> DataFrame:
    """Per tenant: rows written and the action its latest response leads to."""
    latest = payloads.where(F.col("tenant_id").isNotNull()).groupBy("tenant_id").agg(
        F.max_by("snapshot_id", F.struct("landed_at", "snapshot_id")).alias("latest")
    )
    latest_has_items = latest.join(
        items.select(F.col("snapshot_id").alias("latest")).distinct().withColumn("has", F.lit(True)), "latest", "left"
    )
    counts = dim.groupBy("client_id").count()
    j = latest_has_items.join(counts, latest_has_items["tenant_id"] == counts["client_id"], "left")
    action = F.when(F.col("has"), F.lit("replace")).otherwise(F.lit("refused"))
    return j.select(
        F.col("tenant_id").alias("client_id"),
        F.when(F.col("has"), F.coalesce("count", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(prefix),
        action.alias(f"{prefix}_action"),
    )


def refresh_dimensions(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    run_at: datetime | str | None = None,
    tenant_ids: DataFrame | None = None,
) -> DataFrame:
    """Refresh loss reasons, then statuses, for every tenant; one outcome row per tenant.

    The outcome of every response that is new is also appended to the sync-state log.
    """
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "dimensions")
    tenants = _tenants(spark, tables_dir, tenant_ids)
    run_ts = F.lit(run_at).cast("timestamp") if run_at is not None else F.current_timestamp()

    rp = _payloads(spark, tables_dir, "reason_payloads", tenant_ids)
    r_items = D.extract_loss_reasons(rp)
    r_dim = refresh_loss_reasons(spark, tables_dir, out_dir, tenant_ids)
    pp = _payloads(spark, tables_dir, "pipeline_payloads", tenant_ids)
    s_items = D.extract_statuses(pp)
    s_dim = refresh_statuses(spark, tables_dir, out_dir, tenant_ids)

    reasons = _refresh_outcome(rp, r_items, r_dim, "reasons")
    statuses = _refresh_outcome(pp, s_items, s_dim, "statuses")
    out = (
        tenants.select(F.col("id").alias("client_id"))
        .join(reasons, "client_id", "left")
        .join(statuses, "client_id", "left")
        .select(
            "client_id",
            F.coalesce("reasons", F.lit(0)).cast("bigint").alias("reasons"),
            F.coalesce("reasons_action", F.lit("none")).alias("reasons_action"),
            F.coalesce("statuses", F.lit(0)).cast("bigint").alias("statuses"),
            F.coalesce("statuses_action", F.lit("none")).alias("statuses_action"),
        )
    ).persist()
    log_refreshes(spark, tables_dir, out_dir, run_ts, tenant_ids)
    return out


def refresh_outcomes(payloads: DataFrame, items: DataFrame, entity: str) -> DataFrame:
    """One row per response of a known tenant: its rows, and whether it replaces the dictionary."""
    counts = items.groupBy("snapshot_id").agg(F.count("*").alias("rows"))
    rows = F.coalesce("rows", F.lit(0))
    return payloads.where("tenant_id IS NOT NULL").select("tenant_id", "snapshot_id", "landed_at").join(counts, "snapshot_id", "left").select(
        F.col("tenant_id").alias("client_id"), F.lit(entity).alias("entity"), "snapshot_id",
        F.col("landed_at").alias("refreshed_at"), F.when(rows > 0, "replace").otherwise("refused").alias("action"), rows.alias("rows"),
        F.when(rows == 0, "empty dictionary response").alias("last_error"))


def log_refreshes(
    spark: SparkSession, tables_dir: str, out_dir: str, recorded_at: Column, tenant_ids: DataFrame | None = None
) -> str:
    """Append the outcome of every response that the sync-state log in ``out_dir`` lacks; returns the log's path."""
    reasons = _payloads(spark, tables_dir, "reason_payloads", tenant_ids)
    statuses = _payloads(spark, tables_dir, "pipeline_payloads", tenant_ids)
    outcomes = refresh_outcomes(reasons, D.extract_loss_reasons(reasons), ENTITY_REASONS).unionByName(
        refresh_outcomes(statuses, D.extract_statuses(statuses), ENTITY_STATUSES)).withColumn("recorded_at", recorded_at)
    path = f"{out_dir}/sync_state_log"
    outcomes.limit(0).write.mode("append").parquet(path)
    known = spark.read.schema(outcomes.schema).parquet(path).select("entity", "snapshot_id")
    new = materialize(outcomes.join(known, ["entity", "snapshot_id"], "left_anti").select(*outcomes.columns))
    new.write.mode("append").parquet(path)
    return path


def dimension_refresh_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every refresh of every tenant's dictionaries over time, with the last success up to then.

    Read from the sync-state log after the landed responses that it lacks have been added, so a
    second run over the same responses changes nothing.
    """
    use_utc(spark)
    path = log_refreshes(spark, tables_dir, out_dir or new_work_dir(spark, "refresh_history"), F.current_timestamp())
    so_far = Window.partitionBy("client_id", "entity").orderBy("refreshed_at", "snapshot_id").rowsBetween(Window.unboundedPreceding, 0)
    success = F.max(F.when(F.col("action") == "replace", F.col("refreshed_at"))).over(so_far)
    return spark.read.parquet(path).select(
        "client_id", "entity", "snapshot_id", "refreshed_at", "action", "rows", success.alias("last_success_at"))


def dimension_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each dictionary response added, removed or renamed against the tenant's previous one."""
    pp = _payloads(spark, tables_dir, "pipeline_payloads")
    rp = _payloads(spark, tables_dir, "reason_payloads")
    s_items = D.extract_statuses(pp).select(
        "snapshot_id", "pipeline_id", F.col("status_id").alias("item_id"), F.col("status_name").alias("name")
    )
    r_items = D.extract_loss_reasons(rp).select(
        "snapshot_id", F.lit(None).cast("bigint").alias("pipeline_id"), F.col("loss_reason_id").alias("item_id"),
        F.col("loss_reason_name").alias("name"),
    )
    status_changes = D.changes(D.response_order(pp, "status"), s_items)
    reason_changes = D.changes(D.response_order(rp, "reason"), r_items)
    return status_changes.unionByName(reason_changes)


def lead_status_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current leads and known budget per pipeline status, with the status name."""
    current = current_leads(spark, tables_dir)
    funnel = current.groupBy("client_id", "pipeline_id", "status_id").agg(
        F.count("*").alias("leads"),
        F.coalesce(F.sum(F.when(F.col("price") > 0, F.col("price"))), F.lit(0)).cast("bigint").alias("budget"),
    )
    names = status_dimension(spark, tables_dir).select("client_id", "pipeline_id", "status_id", "status_name")
    key = ["client_id", "pipeline_id", "status_id"]
    j = funnel.alias("f").join(
        names.alias("n"),
        [F.col(f"f.{k}") == F.col(f"n.{k}") for k in key],
        "left",
    )
    return j.select(*[F.col(f"f.{k}") for k in key], "n.status_name", "f.leads", "f.budget")

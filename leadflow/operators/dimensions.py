"""Funnel status and loss reason dimensions from landed dictionary responses.

Each landed response is one row holding the whole dictionary of one tenant.
Unnesting is narrow; choosing each tenant's latest response is a window over the
(small) response table, not over the dictionary items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.operators.tenants import tenant_by_slug
from leadflow.schemas import REASON_DIM_COLUMNS, STATUS_DIM_COLUMNS


def _flag(c: Column) -> Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def with_payload_tenant(payloads: DataFrame, tenants: DataFrame) -> DataFrame:
    """Attach the registry tenant id matched on the trimmed slug (NULL when unknown)."""
    t = tenant_by_slug(tenants).select("tenant_slug", "tenant_id")
    return payloads.join(t, payloads["client_slug"] == t["tenant_slug"], "left").drop("tenant_slug")


def extract_statuses(payloads: DataFrame) -> DataFrame:
    """One row per status of every pipeline of every response (payloads carry tenant_id)."""
    pipes = payloads.select(
        "tenant_id", "client_slug", "snapshot_id", "landed_at", F.explode("pipelines").alias("p")
    )
    statuses = pipes.select("*", F.explode("p._embedded.statuses").alias("s"))
    return statuses.select(
        F.col("tenant_id").alias("client_id"),
        "client_slug",
        "snapshot_id",
        F.col("p.id").alias("pipeline_id"),
        F.col("p.name").alias("pipeline_name"),
        F.col("s.id").alias("status_id"),
        F.col("s.name").alias("status_name"),
        F.col("s.sort").alias("sort"),
        _flag(F.col("s.is_final")).alias("is_final"),
        _flag(F.col("s.is_won")).alias("is_won"),
        _flag(F.col("s.is_lost")).alias("is_lost"),
        F.col("landed_at").alias("updated_at"),
    )


def extract_loss_reasons(payloads: DataFrame) -> DataFrame:
    """One row per reason of every response, epoch times as UTC instants."""
    from leadflow.sources.pages import epoch_instant

    items = payloads.select("tenant_id", "client_slug", "snapshot_id", "landed_at", F.explode("loss_reasons").alias("r"))
    return items.select(
        F.col("tenant_id").alias("client_id"),
        "client_slug",
        "snapshot_id",
        F.col("r.id").alias("loss_reason_id"),
        F.col("r.name").alias("loss_reason_name"),
        epoch_instant(F.col("r.created_at")).alias("created_at"),
        epoch_instant(F.col("r.updated_at")).alias("updated_at"),
        F.col("r.sort").alias("sort"),
    )


def latest_nonempty(items: DataFrame, payloads: DataFrame) -> DataFrame:
    """Items of each known tenant's latest response that gives at least one item."""
    with_items = items.select("snapshot_id").distinct()
    candidates = payloads.where(F.col("tenant_id").isNotNull()).join(with_items, "snapshot_id", "left_semi")
    w = Window.partitionBy("tenant_id").orderBy(F.col("landed_at").desc(), F.col("snapshot_id").desc())
    chosen = candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select("snapshot_id")
    return items.join(chosen, "snapshot_id", "left_semi")


def first_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: of several, the lowest in the other columns' order."""
    rest = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(F.min(F.struct(*rest)).alias("row")).select(*[c if c in key else f"row.{c}" for c in rows.columns])


def status_dimension(items: DataFrame) -> DataFrame:
    out = items.withColumn("sort", F.coalesce("sort", F.lit(0)))
    return first_per_key(out.select(*STATUS_DIM_COLUMNS), ["client_id", "pipeline_id", "status_id"])


def reason_dimension(items: DataFrame) -> DataFrame:
    out = items.withColumn("sort", F.coalesce("sort", F.lit(0)))
    return first_per_key(out.select(*REASON_DIM_COLUMNS), ["client_id", "loss_reason_id"])


def response_order(payloads: DataFrame, entity: str) -> DataFrame:
    """Known tenants' responses with the snapshot id of the previous response of the same tenant."""
    w = Window.partitionBy("tenant_id").orderBy("landed_at", "snapshot_id")
    known = payloads.where(F.col("tenant_id").isNotNull())
    return known.select(
        F.col("tenant_id").alias("client_id"),
        F.lit(entity).alias("entity"),
        "snapshot_id",
        F.lag("snapshot_id").over(w).alias("prev_snapshot_id"),
    )


def changes(order: DataFrame, items: DataFrame) -> DataFrame:
    """Added, removed and renamed items of each response compared with the previous one.

    items: (snapshot_id, pipeline_id, item_id, name).
    """
    cur = order.join(items, "snapshot_id").select(
        "client_id", "entity", "snapshot_id", "pipeline_id", "item_id", F.col("name").alias("new_name")
    )
    prev_items = items.select(
        F.col("snapshot_id").alias("prev_snapshot_id"), "pipeline_id", "item_id", F.col("name").alias("old_name")
    )
    old = order.where(F.col("prev_snapshot_id").isNotNull()).join(prev_items, "prev_snapshot_id").select(
        "client_id", "entity", "snapshot_id", "pipeline_id", "item_id", "old_name"
    )
    a, b = cur.alias("a"), old.alias("b")
    cond = (
        (F.col("a.client_id") == F.col("b.client_id"))
        & (F.col("a.entity") == F.col("b.entity"))
        & (F.col("a.snapshot_id") == F.col("b.snapshot_id"))
        & F.col("a.pipeline_id").eqNullSafe(F.col("b.pipeline_id"))
        & (F.col("a.item_id") == F.col("b.item_id"))
    )
    j = a.join(b, cond, "full_outer")
    in_new, in_old = F.col("a.item_id").isNotNull(), F.col("b.item_id").isNotNull()
    change = (
        F.when(in_new & ~in_old, F.lit("added"))
        .when(in_old & ~in_new, F.lit("removed"))
        .when(~F.col("a.new_name").eqNullSafe(F.col("b.old_name")), F.lit("renamed"))
    )
    out = j.select(
        F.coalesce("a.client_id", "b.client_id").alias("client_id"),
        F.coalesce("a.entity", "b.entity").alias("entity"),
        F.coalesce("a.snapshot_id", "b.snapshot_id").alias("snapshot_id"),
        F.coalesce("a.pipeline_id", "b.pipeline_id").alias("pipeline_id"),
        F.coalesce("a.item_id", "b.item_id").alias("item_id"),
        change.alias("change"),
        F.col("b.old_name").alias("old_name"),
        F.col("a.new_name").alias("new_name"),
    )
    return out.where(F.col("change").isNotNull())

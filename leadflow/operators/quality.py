"""Data-quality gates: tenant isolation and batch contracts.

Each check returns a result table (one row per landing folder, file or tenant)
that the ingest jobs consult before any write.  Distinct-value lists are built
with ``collect_set`` after a pre-aggregation by (group, value), so a hot group
only ships its distinct values, never its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.operators.tenants import tenant_by_slug


class TenantMismatch(ValueError):
    """Rows of one tenant's batch carry another tenant's id or slug."""


def _distinct_sorted(values: DataFrame, group: list[str], value: Column, name: str) -> DataFrame:
    """Per group, the sorted distinct non-NULL values (pre-aggregated by value first)."""
    pairs = values.select(*group, value.alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return pairs.groupBy(*group).agg(F.array_sort(F.collect_set("_v")).alias(name))


def strict_tenant_check(records: DataFrame, tenants: DataFrame) -> DataFrame:
    """Per landing folder: record ids and slugs that are not the folder tenant's, and ok.

    Any non-NULL record client_id other than the tenant id (0 included) and any
    non-NULL record client_slug other than the tenant's trimmed slug ('' included)
    is reported; a folder without a registry tenant is never ok.
    """
    t = tenant_by_slug(tenants).select("tenant_slug", "tenant_id")
    folders = records.select("client_slug").distinct()
    folders = folders.join(t, folders["client_slug"] == t["tenant_slug"], "left")
    rec = records.select("client_slug", "record_client_id", "record_client_slug").join(
        folders.select("client_slug", "tenant_id", "tenant_slug"), "client_slug"
    )
    bad_id = F.when(~F.col("record_client_id").eqNullSafe(F.col("tenant_id")), F.col("record_client_id"))
    bad_slug = F.when(~F.col("record_client_slug").eqNullSafe(F.col("tenant_slug")), F.col("record_client_slug"))
    ids = _distinct_sorted(rec, ["client_slug"], bad_id, "bad_ids")
    slugs = _distinct_sorted(rec, ["client_slug"], bad_slug, "bad_slugs")
    out = folders.join(ids, "client_slug", "left").join(slugs, "client_slug", "left")
    empty_l = F.array().cast("array<bigint>")
    empty_s = F.array().cast("array<string>")
    out = out.select(
        "client_slug",
        F.col("tenant_id").alias("client_id"),
        F.coalesce("bad_ids", empty_l).alias("bad_ids"),
        F.coalesce("bad_slugs", empty_s).alias("bad_slugs"),
    )
    ok = F.col("client_id").isNotNull() & (F.size("bad_ids") == 0) & (F.size("bad_slugs") == 0)
    return out.withColumn("ok", ok)


def assert_single_tenant(rows: DataFrame, tenants: DataFrame) -> None:
    """Raise when rows stamped with a tenant id carry another id or slug (positive ids, trimmed slugs)."""
    t = tenants.select(F.col("id").alias("client_id"), F.trim("client_slug").alias("_tslug"))
    j = rows.select("client_id", F.trim("client_slug").alias("_slug")).join(t, "client_id", "left")
    bad = j.where(F.col("_tslug").isNull() | ((F.col("_slug") != "") & (F.col("_slug") != F.col("_tslug"))))
    found = bad.limit(5).collect()
    if found:
        raise TenantMismatch(f"rows belong to another or unknown tenant: {[tuple(r) for r in found]}")

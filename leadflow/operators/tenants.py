"""Tenant resolution: landing folders and slugs to registry tenants and their settings.

The registry (``tenants``) is keyed by ``id``; a landing folder names its tenant
by slug, matched against the registry slug with surrounding spaces removed.
Registry, integration and settings tables have one row per tenant, so Spark
broadcasts them to the large side by its own size check (AQE/auto-broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.config import DEFAULT_LOST_STATUS, DEFAULT_TIMEZONE, DEFAULT_WON_STATUS
from leadflow.functions.domains import normalize_domain


def tenant_by_slug(tenants: DataFrame) -> DataFrame:
    """One row per trimmed registry slug: tenant id, slug, enabled flag and zone; lowest id wins."""
    t = tenants.select(
        F.trim("client_slug").alias("tenant_slug"),
        F.col("id").alias("tenant_id"),
        F.col("is_enabled").alias("tenant_enabled"),
        F.coalesce("timezone", F.lit(DEFAULT_TIMEZONE)).alias("tenant_tz"),
    )
    best = t.groupBy("tenant_slug").agg(F.min_by(F.struct("tenant_id", "tenant_enabled", "tenant_tz"), "tenant_id").alias("t"))
    return best.select("tenant_slug", "t.*")


def tenant_zones(tenants: DataFrame) -> DataFrame:
    """client_id -> IANA zone, the default zone when NULL."""
    return tenants.select(
        F.col("id").alias("client_id"), F.coalesce("timezone", F.lit(DEFAULT_TIMEZONE)).alias("tz")
    ).dropDuplicates(["client_id"])


def outcome_statuses(settings: DataFrame) -> DataFrame:
    """client_id -> won and lost status ids."""
    return settings.select("client_id", "won_status_id", "lost_status_id").dropDuplicates(["client_id"])


def won_lost(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Add is_won and is_lost flags from the tenant's settings (142/143 without a row)."""
    s = outcome_statuses(settings)
    joined = df.join(s, "client_id", "left")
    won = F.coalesce("won_status_id", F.lit(DEFAULT_WON_STATUS))
    lost = F.coalesce("lost_status_id", F.lit(DEFAULT_LOST_STATUS))
    return joined.withColumns(
        {
            "is_won": F.coalesce(F.col("status_id") == won, F.lit(False)),
            "is_lost": F.coalesce(F.col("status_id") == lost, F.lit(False)),
        }
    ).drop("won_status_id", "lost_status_id")


def attach_tenant(df: DataFrame, tenants: DataFrame, slug_col: str = "client_slug") -> DataFrame:
    """Left-join registry tenants on the folder slug; adds tenant_id, tenant_enabled, tenant_tz, tenant_slug."""
    t = tenant_by_slug(tenants)
    return df.join(t, df[slug_col] == t["tenant_slug"], "left")


def resolve_tenants(tenants: DataFrame, integrations: DataFrame) -> DataFrame:
    """Every registry tenant with its lowest-id integration, normalized domain, zone and status."""
    first_integration = integrations.groupBy("client_id").agg(
        F.min_by(F.struct("id", "account_domain"), "id").alias("i")
    )
    joined = tenants.join(
        first_integration.withColumnRenamed("client_id", "_tid"),
        tenants["id"] == F.col("_tid"),
        "left",
    )
    domain = normalize_domain(F.col("i.account_domain"))
    out = joined.select(
        F.col("id").alias("client_id"),
        F.trim("client_slug").alias("client_slug"),
        F.col("i.id").alias("integration_id"),
        F.when(F.col("i.id").isNotNull(), domain).alias("account_domain"),
        F.coalesce("timezone", F.lit(DEFAULT_TIMEZONE)).alias("timezone"),
        "is_enabled",
    )
    status = (
        F.when(F.col("integration_id").isNull(), F.lit("no_integration"))
        .when(F.col("account_domain") == "", F.lit("blank_domain"))
        .when(~F.col("is_enabled"), F.lit("disabled"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("status", status)


def resolve_slugs(slugs: DataFrame, resolved: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each slug to a tenant id: runnable registry tenants first, then the fixed alias map."""
    registry = (
        resolved.where(~F.col("status").isin("no_integration", "blank_domain"))
        .groupBy("client_slug")
        .agg(F.min("client_id").alias("registry_id"))
    )
    alias = aliases.select(F.col("client_slug").alias("_alias"), F.col("client_id").alias("alias_id")).dropDuplicates(
        ["_alias"]
    )
    j = slugs.join(registry, slugs["slug"] == registry["client_slug"], "left").join(
        alias, slugs["slug"] == alias["_alias"], "left"
    )
    return j.select(
        "slug",
        F.coalesce("registry_id", "alias_id").alias("client_id"),
        F.when(F.col("registry_id").isNotNull(), F.lit("registry"))
        .when(F.col("alias_id").isNotNull(), F.lit("map"))
        .otherwise(F.lit("error"))
        .alias("origin"),
    )

"""Daily sales report measures per tenant, configured pipeline and local day.

All measures are computed for every tenant, pipeline and day at once.  A report
day is the calendar date of an instant in the tenant's time zone.  Only
pipelines listed in the tenant's report configuration count.  Quiet days still
get a row of zeros: a spine of (pipeline, day) pairs is generated per configured
pipeline with ``explode(sequence(...))`` (bounded by pipelines x days, not by
data) and the aggregates are left-joined onto it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.config import REASON_NOT_FILLED, REASON_NOT_FOUND
from leadflow.functions.times import local_date
from leadflow.operators.tenants import tenant_zones, won_lost

PIPE_KEY = ["client_id", "pipeline_id"]
DAY_KEY = ["client_id", "pipeline_id", "report_date"]
MEASURES = ["inbound", "won_cnt", "won_sum", "lost_cnt", "lost_sum", "lost_budget_unknown_cnt"]


def configured_pipelines(report_pipelines: DataFrame) -> DataFrame:
    """Distinct (client_id, pipeline_id) pairs of the report configuration."""
    return report_pipelines.select(*PIPE_KEY).dropDuplicates()


def report_leads(current: DataFrame, tenants: DataFrame, settings: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Current leads of configured pipelines with local creation/closing dates and outcome flags."""
    zones = tenant_zones(tenants)
    leads = current.join(pipelines, PIPE_KEY, "left_semi").join(zones, "client_id", "left")
    leads = leads.withColumns(
        {
            "created_date": local_date(F.col("created_at"), F.col("tz")),
            "closed_date": local_date(F.col("closed_at"), F.col("tz")),
        }
    )
    return won_lost(leads, settings)


def _in_range(day: Column, date_from, date_to) -> Column:
    cond = day.isNotNull()
    if date_from is not None:
        cond = cond & (day >= F.lit(date_from).cast("date"))
    if date_to is not None:
        cond = cond & (day <= F.lit(date_to).cast("date"))
    return cond


def positive(c: Column) -> Column:
    return F.when(c > 0, c)


def inbound_by_source(leads: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Leads created per day and source (NULL and '' skipped), ranked by count then source."""
    created = leads.where(_in_range(F.col("created_date"), date_from, date_to))
    created = created.where(F.col("source").isNotNull() & (F.col("source") != ""))
    counts = created.groupBy("client_id", "pipeline_id", F.col("created_date").alias("report_date"), "source").agg(
        F.count("*").alias("cnt")
    )
    w = Window.partitionBy(*DAY_KEY).orderBy(F.col("cnt").desc(), F.col("source").asc())
    return counts.withColumn("rank", F.row_number().over(w))


def inbound_by_campaign(leads: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Leads created per day and (utm_source, utm_medium, utm_campaign), NULL as its own group."""
    created = leads.where(_in_range(F.col("created_date"), date_from, date_to))
    return created.groupBy(
        "client_id", "pipeline_id", F.col("created_date").alias("report_date"),
        "utm_source", "utm_medium", "utm_campaign",
    ).agg(F.count("*").alias("cnt"))


def closing_measures(leads: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Won/lost counts and sums of leads closed per day, in one aggregate (no spine)."""
    closed = leads.where(_in_range(F.col("closed_date"), date_from, date_to))
    won, lost, price = F.col("is_won"), F.col("is_lost"), F.col("price")
    return closed.groupBy("client_id", "pipeline_id", F.col("closed_date").alias("report_date")).agg(
        F.count_if(won).alias("won_cnt"),
        F.sum(F.when(won, positive(price))).alias("won_sum"),
        F.count_if(lost).alias("lost_cnt"),
        F.sum(F.when(lost, positive(price))).alias("lost_sum"),
        F.count_if(lost & (price.isNull() | (price <= 0))).alias("lost_budget_unknown_cnt"),
    )


def days_between(first: Column, last: Column) -> Column:
    """Every date from first to last; none if the range is empty."""
    return F.when(first <= last, F.sequence(first, last))


def day_spine(pipelines: DataFrame, date_from, date_to) -> DataFrame:
    """Every configured pipeline crossed with every date in [date_from, date_to], by a generator."""
    days = days_between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))
    return pipelines.select(*PIPE_KEY, F.explode(days).alias("report_date"))


def tenant_day_spine(pipelines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Configured pipelines crossed with their tenant's own [date_from, date_to] range."""
    days = days_between(F.col("date_from"), F.col("date_to"))
    return pipelines.join(ranges, "client_id").select(*PIPE_KEY, F.explode(days).alias("report_date"))


def fill_spine(spine: DataFrame, measures: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join measures onto the spine; missing measures become 0."""
    out = spine.join(measures.select(*DAY_KEY, *columns), DAY_KEY, "left")
    return out.select(*DAY_KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def latest_reason_dictionary(reason_payloads: DataFrame, tenants: DataFrame) -> DataFrame:
    """(client_id, loss_reason_id, name) of each tenant's latest reason response, distinct names."""
    from leadflow.operators.tenants import tenant_by_slug

    t = tenant_by_slug(tenants)
    p = reason_payloads.join(t, reason_payloads["client_slug"] == t["tenant_slug"])
    w = Window.partitionBy("tenant_id").orderBy(F.col("landed_at").desc(), F.col("snapshot_id").desc())
    latest = p.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    items = latest.select(F.col("tenant_id").alias("client_id"), F.explode("loss_reasons").alias("r"))
    return items.select(
        "client_id", F.col("r.id").alias("loss_reason_id"), F.col("r.name").alias("reason_name")
    ).where(F.col("loss_reason_id").isNotNull()).dropDuplicates()


def label_lost_leads(lost: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Lost leads with a reason label: each dictionary name of their id, 'not found' or 'not filled'."""
    filled = F.col("loss_reason_id").isNotNull() & (F.col("loss_reason_id") != 0)
    joined = lost.join(dictionary, ["client_id", "loss_reason_id"], "left")
    reason = (
        F.when(~filled | F.col("loss_reason_id").isNull(), F.lit(REASON_NOT_FILLED))
        .when(F.col("reason_name").isNull(), F.lit(REASON_NOT_FOUND))
        .otherwise(F.col("reason_name"))
    )
    return joined.withColumn("reason", reason).drop("reason_name")


def loss_reasons(leads: DataFrame, dictionary: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Lost leads closed per day grouped by reason name, with counts, known budgets and rank."""
    lost = leads.where(F.col("is_lost") & _in_range(F.col("closed_date"), date_from, date_to))
    labelled = label_lost_leads(lost, dictionary)
    grouped = labelled.groupBy("client_id", "pipeline_id", F.col("closed_date").alias("report_date"), "reason").agg(
        F.count("*").alias("cnt"), F.coalesce(F.sum(positive(F.col("price"))), F.lit(0)).cast("bigint").alias("sum_price")
    )
    w = Window.partitionBy(*DAY_KEY).orderBy(F.col("cnt").desc(), F.col("sum_price").desc(), F.col("reason").asc())
    return grouped.withColumn("rank", F.row_number().over(w))


def totals(spine: DataFrame, inbound: DataFrame, closing: DataFrame) -> DataFrame:
    """Six measures per pipeline and day plus a tenant-wide total row per day (pipeline_id NULL)."""
    inbound_sum = inbound.groupBy(*DAY_KEY).agg(F.sum("cnt").alias("inbound"))
    per_pipe = fill_spine(spine, inbound_sum, ["inbound"]).join(
        fill_spine(spine, closing, MEASURES[1:]), DAY_KEY
    )
    per_pipe = per_pipe.withColumn("is_total", F.lit(False))
    tenant = per_pipe.groupBy("client_id", "report_date").agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
    tenant = tenant.withColumns({"pipeline_id": F.lit(None).cast("bigint"), "is_total": F.lit(True)})
    cols = ["client_id", "pipeline_id", "report_date", "is_total", *MEASURES]
    return per_pipe.select(*cols).unionByName(tenant.select(*cols))

"""Tables for BI dashboards over the current state of every lead."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.config import REASON_NOT_FILLED, REASON_NOT_FOUND
from leadflow.functions.times import local_date
from leadflow.operators import dimensions as D
from leadflow.operators.mart import budget, current_leads, preferred_rows, total, with_local_dates, with_outcome
from leadflow.operators.reports import configured_pipelines, latest_reason_dictionary
from leadflow.operators.tenants import tenant_zones
from leadflow.session import new_work_dir, use_utc
from leadflow.sinks.versions import read_last_version, write_new_version
from leadflow.sources.tables import read_table

MART_COLUMNS = [
    "client_id", "lead_id", "pipeline_id", "pipeline_name", "status_id", "status_name", "outcome", "reason", "budget",
    "source", "channel", "utm_source", "utm_medium", "utm_campaign", "manager_id", "created_date", "closed_date", "is_deleted",
]


def leads_of(
    spark: SparkSession, tables_dir: str, columns: list[str] | None = None, exclude_deleted: bool = False
) -> DataFrame:
    """The current leads of the fact log in ``tables_dir``, with further ``columns`` of theirs."""
    use_utc(spark)
    facts, tenants, settings = (read_table(spark, tables_dir, name) for name in ("lead_facts", "tenants", "tenant_settings"))
    return current_leads(facts, tenants, settings, columns, exclude_deleted)


def status_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipeline and status names by tenant, pipeline and status; the lowest ones where a key repeats."""
    payloads = D.with_payload_tenant(read_table(spark, tables_dir, "pipeline_payloads"), read_table(spark, tables_dir, "tenants"))
    items = D.latest_nonempty(D.extract_statuses(payloads), payloads)
    names = [F.min(c).alias(c) for c in ("pipeline_name", "status_name")]
    return items.groupBy("client_id", "pipeline_id", "status_id").agg(*names)


def reason_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss reason names by tenant and reason; the lowest one where a key repeats."""
    payloads = D.with_payload_tenant(read_table(spark, tables_dir, "reason_payloads"), read_table(spark, tables_dir, "tenants"))
    items = D.latest_nonempty(D.extract_loss_reasons(payloads), payloads)
    return items.groupBy("client_id", "loss_reason_id").agg(F.min("loss_reason_name").alias("reason_name"))


def lead_mart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every current lead with outcome, budget, local dates and dictionary names.

    The mart is a new version beside the last one, partitioned by tenant.  Readers take the last
    complete version (``read_mart``), so a run that stops half-way leaves the old mart in place.
    """
    copied = ["pipeline_id", "status_id", "loss_reason_id", "channel", "utm_source", "utm_medium", "utm_campaign", "manager_id", "is_deleted"]
    leads = leads_of(spark, tables_dir, copied)
    leads = leads.join(status_names(spark, tables_dir), ["client_id", "pipeline_id", "status_id"], "left")
    leads = leads.join(reason_names(spark, tables_dir), ["client_id", "loss_reason_id"], "left")
    unfilled = F.coalesce("loss_reason_id", F.lit(0)) == 0
    reason = F.when(unfilled, REASON_NOT_FILLED).otherwise(F.coalesce("reason_name", F.lit(REASON_NOT_FOUND)))
    mart = leads.withColumn("reason", F.when(F.col("outcome") == "lost", reason)).select(*MART_COLUMNS)
    out_dir = out_dir or new_work_dir(spark, "mart")
    write_new_version(mart, f"{out_dir}/lead_mart", ["client_id"])
    return read_mart(spark, out_dir, mart.schema)


def read_mart(spark: SparkSession, out_dir: str, schema=None) -> DataFrame:
    """The last complete mart in ``out_dir``."""
    return read_last_version(spark, f"{out_dir}/lead_mart", schema).select(*MART_COLUMNS)


def source_performance(spark: SparkSession, tables_dir: str, exclude_deleted: bool = False) -> DataFrame:
    """Leads, won and lost deals, revenue and win rate per source and month of creation."""
    leads = leads_of(spark, tables_dir, exclude_deleted=exclude_deleted)
    won, lost = F.col("outcome") == "won", F.col("outcome") == "lost"
    month = F.trunc("created_date", "month").alias("month")
    return leads.groupBy("client_id", month, "source").agg(
        F.count("*").alias("leads"),
        F.count_if(won).alias("won"),
        F.count_if(lost).alias("lost"),
        total(F.when(won, F.col("budget"))).alias("revenue"),
        (F.count_if(won) / F.count("*")).alias("win_rate"),
    )


def morning_check(
    spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None, usual_days: int = 28, exclude_deleted: bool = False
) -> DataFrame:
    """Yesterday's leads and sales of every reported pipeline beside their daily mean before.

    Yesterday is the day before ``as_of`` (the latest creation of a lead, if not given) in the
    tenant's zone.  A pipeline is silent if it got no lead although it usually gets one a day.
    """
    leads = leads_of(spark, tables_dir, ["pipeline_id"], exclude_deleted)
    if as_of is None:
        as_of = read_table(spark, tables_dir, "lead_facts").agg(F.max("created_at")).first()[0]
    pipelines = configured_pipelines(read_table(spark, tables_dir, "report_pipelines"))
    zones = tenant_zones(read_table(spark, tables_dir, "tenants"))
    today = local_date(F.lit(as_of).cast("timestamp"), F.col("tz"))
    days = pipelines.select("client_id").distinct().join(zones, "client_id", "left").select("client_id", F.date_sub(today, 1).alias("report_date"))

    def on(day: str, usual: bool = False):
        before = F.datediff("report_date", day)
        return before.between(1, usual_days) if usual else before == 0

    inbound, won, lost = F.col("source").isNotNull(), F.col("outcome") == "won", F.col("outcome") == "lost"
    measures = leads.join(days, "client_id").groupBy("client_id", "pipeline_id").agg(
        F.count_if(inbound & on("created_date")).alias("inbound"),
        F.count_if(won & on("closed_date")).alias("won_cnt"),
        F.sum(F.when(won & on("closed_date"), F.col("budget"))).alias("won_sum"),
        F.count_if(lost & on("closed_date")).alias("lost_cnt"),
        F.sum(F.when(lost & on("closed_date"), F.col("budget"))).alias("lost_sum"),
        F.count_if(inbound & on("created_date", usual=True)).alias("before_inbound"),
        F.sum(F.when(won & on("closed_date", usual=True), F.col("budget"))).alias("before_won_sum"),
    )
    found = pipelines.join(days, "client_id").join(measures, ["client_id", "pipeline_id"], "left")
    found = found.na.fill(0, ["inbound", "won_cnt", "won_sum", "lost_cnt", "lost_sum", "before_inbound", "before_won_sum"])
    usual = (F.col("before_inbound") / usual_days).alias("usual_inbound")
    return found.select(
        "client_id", "pipeline_id", "report_date", "inbound", "won_cnt", "won_sum", "lost_cnt", "lost_sum", usual,
        (F.col("before_won_sum") / usual_days).alias("usual_won_sum"),
        ((F.col("inbound") == 0) & (F.col("before_inbound") >= usual_days)).alias("silent"),
    )


def report_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current leads that the daily report leaves out or counts incompletely, a row for each reason.

    A lead of a pipeline that is not reported has that one gap only.  A lead without a gap is
    counted in full on its creation day and, once closed, on its closing day.
    """
    use_utc(spark)
    names = ("lead_facts", "tenants", "tenant_settings", "report_pipelines", "reason_payloads")
    facts, tenants, settings, pipelines, reasons = (read_table(spark, tables_dir, name) for name in names)
    columns = ["pipeline_id", "status_id", "loss_reason_id", "price", "manager_id", "created_at", "closed_at", "is_deleted", "source"]
    leads = with_local_dates(with_outcome(preferred_rows(facts, columns), settings), tenants)
    reported = configured_pipelines(pipelines).withColumn("is_reported", F.lit(True))
    known = latest_reason_dictionary(reasons, tenants).select("client_id", "loss_reason_id").distinct().withColumn("is_known", F.lit(True))
    leads = leads.join(reported, ["client_id", "pipeline_id"], "left").join(known, ["client_id", "loss_reason_id"], "left")

    closed, lost = F.col("outcome") != "open", F.col("outcome") == "lost"
    unfilled = F.coalesce("loss_reason_id", F.lit(0)) == 0
    gaps = {
        "deleted": F.col("is_deleted") == 1,
        "created": F.col("created_date").isNull(),
        "source": F.coalesce("source", F.lit("")) == "",
        "closed": closed & F.col("closed_date").isNull(),
        "budget": closed & budget().isNull(),
        "reason": lost & unfilled,
        "unknown reason": lost & ~unfilled & F.col("is_known").isNull(),
    }
    found = F.array_compact(F.array(*[F.when(applies, gap) for gap, applies in gaps.items()]))
    found = F.when(F.col("is_reported").isNull(), F.array(F.lit("pipeline"))).otherwise(found)
    return leads.select("client_id", "lead_id", F.explode(found).alias("gap"), "pipeline_id", "manager_id", "created_date", "closed_date")

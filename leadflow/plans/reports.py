"""Daily report jobs over the current state of the lead fact log.

Each job reduces the fact log to current leads (one shuffle by lead), keeps
configured pipelines, assigns tenant-local days and aggregates by
(client_id, pipeline_id, report_date).  ``date_from``/``date_to`` bound the days
(inclusive); left as None they cover every day with activity in the log.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.times import local_date
from leadflow.operators import reports as R
from leadflow.operators.report_text import render_reports
from leadflow.operators.tenants import tenant_zones
from leadflow.operators.versions import current_report_columns
from leadflow.session import keep_on_disk, new_work_dir, use_utc
from leadflow.sinks.versions import read_last_version, write_new_version
from leadflow.sources.tables import read_table


def current_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every lead with the columns the reports use (others pruned at the scan)."""
    use_utc(spark)
    return current_report_columns(read_table(spark, tables_dir, "lead_facts"))


def _report_inputs(spark: SparkSession, tables_dir: str):
    current = current_leads(spark, tables_dir)
    pipelines = R.configured_pipelines(read_table(spark, tables_dir, "report_pipelines"))
    leads = R.report_leads(
        current, read_table(spark, tables_dir, "tenants"), read_table(spark, tables_dir, "tenant_settings"), pipelines
    )
    return leads, pipelines


def activity_bounds(leads: DataFrame) -> tuple[date | None, date | None]:
    """Earliest and latest local day on which a report lead was created or closed (one-row result)."""
    row = leads.agg(
        F.least(F.min("created_date"), F.min("closed_date")).alias("lo"),
        F.greatest(F.max("created_date"), F.max("closed_date")).alias("hi"),
    ).first()
    return row["lo"], row["hi"]


def _resolve_range(leads: DataFrame, date_from, date_to):
    if date_from is None or date_to is None:
        lo, hi = activity_bounds(leads)
        date_from = lo if date_from is None else date_from
        date_to = hi if date_to is None else date_to
    return date_from, date_to


def report_inbound_by_source(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    leads, _ = _report_inputs(spark, tables_dir)
    return R.inbound_by_source(leads, date_from, date_to).select(
        "client_id", "pipeline_id", "report_date", "source", "cnt", F.col("rank").cast("int")
    )


def report_inbound_by_campaign(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    leads, _ = _report_inputs(spark, tables_dir)
    return R.inbound_by_campaign(leads, date_from, date_to)


def _closing_on_spine(spark, tables_dir, date_from, date_to, columns):
    leads, pipelines = _report_inputs(spark, tables_dir)
    date_from, date_to = _resolve_range(leads, date_from, date_to)
    spine = R.day_spine(pipelines, date_from, date_to)
    if date_from is None:
        return spine.select(*R.DAY_KEY, *[F.lit(0).cast("bigint").alias(c) for c in columns]).limit(0)
    return R.fill_spine(spine, R.closing_measures(leads, date_from, date_to), columns)


def report_sales(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    return _closing_on_spine(spark, tables_dir, date_from, date_to, ["won_cnt", "won_sum", "lost_cnt"])


def report_lost_revenue(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    return _closing_on_spine(spark, tables_dir, date_from, date_to, ["lost_sum", "lost_budget_unknown_cnt"])


def report_loss_reasons(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    leads, _ = _report_inputs(spark, tables_dir)
    dictionary = R.latest_reason_dictionary(
        read_table(spark, tables_dir, "reason_payloads"), read_table(spark, tables_dir, "tenants")
    )
    return R.loss_reasons(leads, dictionary, date_from, date_to).select(
        "client_id", "pipeline_id", "report_date", "reason", "cnt", "sum_price", F.col("rank").cast("int")
    )


def report_totals(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    """Six measures per configured pipeline and day, plus a tenant total per day.

    The inbound and closing measures read the same current leads with different
    columns, so Spark could not share one scan; the narrowed current leads are
    persisted once instead (lost blocks are recomputed).
    """
    leads, pipelines = _report_inputs(spark, tables_dir)
    leads = keep_on_disk(leads)
    date_from, date_to = _resolve_range(leads, date_from, date_to)
    spine = R.day_spine(pipelines, date_from, date_to)
    inbound = R.inbound_by_source(leads, date_from, date_to)
    closing = R.closing_measures(leads, date_from, date_to)
    return R.totals(spine, inbound, closing)


def _tenant_ranges(leads: DataFrame) -> DataFrame:
    """Per tenant, the first and last local day with a report lead created or closed."""
    return leads.groupBy("client_id").agg(
        F.least(F.min("created_date"), F.min("closed_date")).alias("date_from"),
        F.greatest(F.max("created_date"), F.max("closed_date")).alias("date_to"),
    ).where(F.col("date_from").isNotNull())


def backfill_daily_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All report tables for every local day of every tenant's history, written by tenant and day.

    Each report table gets a new version, so a rerun replaces every day, also those that no
    longer have rows.  It is partitioned by client_id into folders and by report_date into
    files of successive days: a day has a few rows, and a file for each would cost far more
    time than its rows.  Returns the totals table as written.
    """
    leads, pipelines = _report_inputs(spark, tables_dir)
    leads = keep_on_disk(leads)
    ranges = _tenant_ranges(leads)
    spine = R.tenant_day_spine(pipelines, ranges)
    inbound = R.inbound_by_source(leads)
    closing = R.closing_measures(leads)
    dictionary = R.latest_reason_dictionary(
        read_table(spark, tables_dir, "reason_payloads"), read_table(spark, tables_dir, "tenants")
    )
    tables = {
        "inbound_by_source": inbound,
        "sales": R.fill_spine(spine, closing, ["won_cnt", "won_sum", "lost_cnt"]),
        "lost_revenue": R.fill_spine(spine, closing, ["lost_sum", "lost_budget_unknown_cnt"]),
        "loss_reasons": R.loss_reasons(leads, dictionary),
        "totals": R.totals(spine, inbound, closing),
    }
    out_dir = out_dir or new_work_dir(spark, "daily_reports")
    for name, df in tables.items():
        write_new_version(df, f"{out_dir}/{name}", ["client_id"], ["report_date"])
    leads.unpersist()
    written = read_last_version(spark, f"{out_dir}/totals", tables["totals"].schema)
    return written.select("client_id", "pipeline_id", "report_date", "is_total", *R.MEASURES)


def tenant_yesterdays(tenants: DataFrame, as_of: datetime | str | None) -> DataFrame:
    """client_id -> ``yesterday``, the day before ``as_of`` in the tenant's own time zone."""
    today = local_date(F.lit(as_of).cast("timestamp"), F.col("tz"))
    return tenant_zones(tenants).select("client_id", F.date_sub(today, 1).alias("yesterday"))


def daily_report(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Each tenant's report text for yesterday, as seen at ``as_of`` in the tenant's time zone.

    ``as_of`` defaults to the last load of the fact log.  One row per tenant with a
    configured pipeline: client_id, report_date, text.
    """
    leads, pipelines = _report_inputs(spark, tables_dir)
    tenants = read_table(spark, tables_dir, "tenants")
    if as_of is None:
        as_of = read_table(spark, tables_dir, "lead_facts").agg(F.max("etl_loaded_at")).first()[0]
    days = tenant_yesterdays(tenants, as_of)
    created, closed = F.col("created_date") == F.col("yesterday"), F.col("closed_date") == F.col("yesterday")
    leads = keep_on_disk(leads.join(days, "client_id").where(created | closed))
    spine = R.tenant_day_spine(
        pipelines, days.select("client_id", F.col("yesterday").alias("date_from"), F.col("yesterday").alias("date_to"))
    )
    inbound = R.inbound_by_source(leads.where(created))
    dictionary = R.latest_reason_dictionary(read_table(spark, tables_dir, "reason_payloads"), tenants)
    reasons = R.loss_reasons(leads.where(closed), dictionary)
    totals = R.totals(spine, inbound, R.closing_measures(leads.where(closed)))
    names = read_table(spark, tables_dir, "report_pipelines").dropDuplicates(["client_id", "pipeline_id"])
    return render_reports(names, totals, inbound, reasons)

"""Open deals measured against the history of the fact log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.operators.mart import preferred_rows, total, with_outcome
from leadflow.operators.versions import LEAD_KEY
from leadflow.plans.mart import leads_of
from leadflow.session import materialize, use_utc
from leadflow.sources.tables import read_table

STATUS_KEY = ["client_id", "pipeline_id", "status_id"]
MICROS_A_DAY = 86_400_000_000


def revenue_forecast(spark: SparkSession, tables_dir: str, exclude_deleted: bool = False) -> DataFrame:
    """Budget of the open deals in each status, weighted by how often deals that passed it were won.

    A lead counts once for every status it ever had, with its present outcome.
    """
    leads = leads_of(spark, tables_dir, ["pipeline_id", "status_id"], exclude_deleted)
    passed = read_table(spark, tables_dir, "lead_facts").select("client_id", "lead_id", "pipeline_id", "status_id").distinct()
    closed = leads.where("outcome <> 'open'").select(*LEAD_KEY, "outcome")
    past = passed.join(closed, LEAD_KEY).groupBy(*STATUS_KEY).agg(
        F.count_if(F.col("outcome") == "won").alias("passed_won"), F.count_if(F.col("outcome") == "lost").alias("passed_lost"))
    now = leads.where("outcome = 'open'").groupBy(*STATUS_KEY).agg(
        F.count("*").alias("open_leads"), total(F.col("budget")).alias("open_budget"), F.lit(0).alias("is_now"))
    # A union brings both sides together, as null pipelines and statuses are groups too.
    both = now.unionByName(past, allowMissingColumns=True).groupBy(*STATUS_KEY).agg(
        F.max("is_now").alias("is_now"), *[total(F.col(c)).alias(c) for c in ("open_leads", "open_budget", "passed_won", "passed_lost")])
    rate = F.try_divide("passed_won", F.col("passed_won") + F.col("passed_lost"))
    return both.where("is_now IS NOT NULL").withColumn("win_rate", rate).select(
        *STATUS_KEY, "open_leads", "open_budget", "passed_won", "passed_lost", "win_rate",
        (F.col("open_budget") * F.col("win_rate")).alias("expected_revenue"))


def status_stays(facts: DataFrame) -> DataFrame:
    """Stays of leads in a status: since, and until (NULL while it lasts).

    Of several rows of a version the preferred one counts, so versions loaded again change nothing.
    """
    versions = preferred_rows(facts, ["pipeline_id", "status_id"], [*LEAD_KEY, "version"])
    history = Window.partitionBy(*LEAD_KEY).orderBy("version")
    status = F.struct("pipeline_id", "status_id")
    before = F.lag(status).over(history)
    starts = versions.withColumn("same", before.isNotNull() & before.eqNullSafe(status)).where("NOT same")
    return starts.select(*LEAD_KEY, "pipeline_id", "status_id", F.col("version").alias("since"), F.lead("version").over(history).alias("until"))


def shorter_stays(rows: DataFrame) -> DataFrame:
    """For rows with a status and a ``length``: past_stays in that status, and how many were ``shorter``.

    ``rows`` has finished stays summed up by length (``stays``) and open deals (``stays`` NULL).
    They are counted per day of length first and then within each day, so that no task gets a
    whole status.
    """
    rows = rows.withColumn("day", F.floor(F.col("length") / MICROS_A_DAY))
    days = rows.groupBy(*STATUS_KEY, "day").agg(total(F.col("stays")).alias("stays"))
    earlier = Window.partitionBy(*STATUS_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = materialize(days.select(
        F.struct(*STATUS_KEY, "day").alias("status_day"),
        F.sum("stays").over(Window.partitionBy(*STATUS_KEY)).alias("past_stays"),
        F.coalesce(F.sum("stays").over(earlier), F.lit(0)).alias("earlier"),
    ))
    within = Window.partitionBy(*STATUS_KEY, "day").orderBy("length").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.coalesce(F.sum("stays").over(within), F.lit(0)))
    same = F.struct(*STATUS_KEY, "day").eqNullSafe(F.col("status_day"))
    return rows.where("stays IS NULL").join(days, same).withColumn("shorter", F.col("earlier") + F.col("within"))


def stuck_deals(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """How long every open deal has been in its status, and the share of past stays that were shorter.

    ``as_of`` defaults to the latest version in the fact log.
    """
    use_utc(spark)
    facts = read_table(spark, tables_dir, "lead_facts")
    if as_of is None:
        as_of = facts.agg(F.max("version")).first()[0]
    stays = materialize(status_stays(facts))
    until = F.coalesce("until", F.lit(as_of).cast("timestamp"))
    stays = stays.withColumn("length", F.unix_micros(until) - F.unix_micros("since"))
    finished = stays.where("until IS NOT NULL").groupBy(*STATUS_KEY, "length").agg(F.count("*").alias("stays"))
    last = with_outcome(stays.where("until IS NULL"), read_table(spark, tables_dir, "tenant_settings")).where("outcome = 'open'")
    rows = last.select(*LEAD_KEY, "pipeline_id", "status_id", "since", "length").unionByName(finished, allowMissingColumns=True)
    return shorter_stays(rows).select(
        *LEAD_KEY, "pipeline_id", "status_id", "since", (F.col("length") / MICROS_A_DAY).alias("days"), "past_stays",
        F.try_divide("shorter", "past_stays").alias("longer_than"))

"""The daily report as text, one row per tenant and day.

Every configured pipeline takes one line: new leads with their sources, won deals, and
lost deals with their reasons.  A last line sums up the tenant.  Lists are bounded by the
number of sources, reasons and pipelines, never by the number of leads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.money import format_money

PIPELINE_DAY = ["client_id", "pipeline_id", "report_date"]


def ranked_counts(rows: DataFrame, label: str, name: str) -> DataFrame:
    """Per pipeline and day the labels with their counts in rank order, as ' (a 3, b 1)'."""
    entry = F.struct("rank", F.format_string("%s %d", label, "cnt").alias("entry"))
    entries = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["entry"])
    return rows.groupBy(*PIPELINE_DAY).agg(F.concat(F.lit(" ("), F.array_join(entries, ", "), F.lit(")")).alias(name))


def measures_sentence(sources: Column, reasons: Column) -> Column:
    """One sentence on the measures of a row of the totals table."""
    unknown = F.when(F.col("lost_budget_unknown_cnt") > 0, F.format_string(", %d of unknown budget", "lost_budget_unknown_cnt"))
    return F.concat(
        F.format_string("new %d", "inbound"), F.coalesce(sources, F.lit("")),
        F.format_string("; won %d for ", "won_cnt"), format_money(F.col("won_sum")),
        F.format_string("; lost %d worth ", "lost_cnt"), format_money(F.col("lost_sum")),
        F.coalesce(unknown, F.lit("")), F.coalesce(reasons, F.lit("")),
    )


def render_reports(report_pipelines: DataFrame, totals: DataFrame, inbound: DataFrame, reasons: DataFrame) -> DataFrame:
    """client_id, report_date and text from the day's measures, sources and loss reasons."""
    names = report_pipelines.select("client_id", "pipeline_id", "display_name", "position")
    rows = (
        totals.where(~F.col("is_total"))
        .join(names, ["client_id", "pipeline_id"])
        .join(ranked_counts(inbound, "source", "sources"), PIPELINE_DAY, "left")
        .join(ranked_counts(reasons, "reason", "reasons"), PIPELINE_DAY, "left")
    )
    line = F.concat("display_name", F.lit(": "), measures_sentence(F.col("sources"), F.col("reasons")))
    lines = rows.groupBy("client_id", "report_date").agg(
        F.array_sort(F.collect_list(F.struct("position", "pipeline_id", line.alias("line")))).alias("lines")
    )
    nothing = F.lit(None).cast("string")
    summary = totals.where("is_total").withColumn("summary", measures_sentence(nothing, nothing))
    text = F.array_join(F.concat(
        F.array(F.date_format("report_date", "yyyy-MM-dd")),
        F.transform("lines", lambda x: x["line"]),
        F.array(F.concat(F.lit("All pipelines: "), F.col("summary"))),
    ), "\n")
    return lines.join(summary, ["client_id", "report_date"]).select("client_id", "report_date", text.alias("text"))

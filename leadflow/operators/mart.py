"""Current leads as BI tables show them: outcome, known budget, clean source and local dates.

Between the rows of a lead the greatest version wins, then the latest load, then the rest of the
row, column by column in table order with NULL lowest.  ``max`` of a struct does just that and
combines before the shuffle, so a lead with very many rows costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.config import DEFAULT_LOST_STATUS, DEFAULT_WON_STATUS
from leadflow.functions.times import local_date
from leadflow.operators.tenants import outcome_statuses, tenant_zones
from leadflow.operators.versions import LEAD_KEY
from leadflow.schemas import FACT_COLUMNS

WHITE_SPACE = " \t\n\x0b\f\r"
#: Columns in the order in which they decide between rows of a lead.
DECIDING = ["version", "etl_loaded_at"] + [c for c in FACT_COLUMNS if c not in (*LEAD_KEY, "version", "etl_loaded_at")]


def preferred_rows(facts: DataFrame, columns: list[str], key: list[str] | None = None) -> DataFrame:
    """``columns`` of the row that wins for each key (a lead, if none is given).

    Only the columns that decide up to the last wanted one are read.
    """
    key = key or LEAD_KEY
    needed = 1 + max(DECIDING.index(c) for c in columns)
    best = F.max(F.struct(*[c for c in DECIDING[:needed] if c not in key])).alias("best")
    return facts.groupBy(*key).agg(best).select(*key, *[f"best.{c}" for c in columns if c not in key])


def trimmed(text: Column) -> Column:
    """Text without outer white space, NULL if nothing is left."""
    return F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def with_outcome(leads: DataFrame, settings: DataFrame) -> DataFrame:
    """Add outcome (won, lost or open, by the tenant's status ids)."""
    status = F.col("status_id")
    won = F.coalesce("won_status_id", F.lit(DEFAULT_WON_STATUS))
    lost = F.coalesce("lost_status_id", F.lit(DEFAULT_LOST_STATUS))
    outcome = F.when(status == won, "won").when(status == lost, "lost").otherwise("open")
    joined = leads.join(outcome_statuses(settings), "client_id", "left")
    return joined.withColumn("outcome", outcome).drop("won_status_id", "lost_status_id")


def with_local_dates(leads: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add created_date and closed_date in the tenant's zone."""
    dates = {f"{name}_date": local_date(F.col(f"{name}_at"), F.col("tz")) for name in ("created", "closed")}
    return leads.join(tenant_zones(tenants), "client_id", "left").withColumns(dates).drop("tz")


def budget() -> Column:
    """The price if it is known, that is positive."""
    return F.when(F.col("price") > 0, F.col("price"))


def total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("bigint")


def current_leads(
    facts: DataFrame, tenants: DataFrame, settings: DataFrame, columns: list[str] | None = None, exclude_deleted: bool = False
) -> DataFrame:
    """One row per lead: its key, outcome, budget, source, created_date, closed_date and ``columns``."""
    columns = columns or []
    wanted = ["status_id", "price", "created_at", "closed_at", "source", *columns, *(["is_deleted"] if exclude_deleted else [])]
    leads = preferred_rows(facts, list(dict.fromkeys(wanted)))
    if exclude_deleted:
        leads = leads.where("is_deleted IS DISTINCT FROM 1")
    leads = with_local_dates(with_outcome(leads, settings), tenants)
    source = F.lower(trimmed(F.col("source"))).alias("source")
    return leads.select(*LEAD_KEY, "outcome", budget().alias("budget"), source, "created_date", "closed_date", *columns)

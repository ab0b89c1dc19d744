"""The append-only lead fact log and its current-version snapshot.

Every load appends lead versions.  The current state of a lead is its row with
the greatest ``version``, then the latest ``etl_loaded_at``.  Reducing the log is
one shuffle by (client_id, lead_id); ``row_number() == 1`` plans as a
WindowGroupLimit, so only the winning row per lead survives the sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.schemas import FACT_COLUMNS

LEAD_KEY = ["client_id", "lead_id"]


# Columns the reports read from a current lead.  They lead the tie-break below,
# so ranking by them alone picks a row whose report columns equal those of the
# full-row winner, and report jobs can prune every other column at the scan.
REPORT_COLUMNS = [
    "pipeline_id", "status_id", "price", "loss_reason_id", "created_at", "closed_at",
    "source", "utm_source", "utm_medium", "utm_campaign",
]
# Between different rows of a lead with equal version and load time, the rest of
# the row decides, column by column (greatest first, NULL last): the report
# columns first, then the others in table order.  The choice is reproducible on
# any engine.
TIE_BREAK = REPORT_COLUMNS + [
    c for c in FACT_COLUMNS if c not in REPORT_COLUMNS and c not in ("client_id", "lead_id", "version", "etl_loaded_at")
]


def _tie_break() -> list[F.Column]:
    return [F.col(c).desc_nulls_last() for c in TIE_BREAK]


def current_report_columns(facts: DataFrame) -> DataFrame:
    """Current version of every lead, keeping only the key and the report columns.

    Ranks by version, load time and the report columns (the leading part of the
    full tie-break), so only those columns are read from the log.
    """
    narrow = facts.select(*LEAD_KEY, "version", "etl_loaded_at", *REPORT_COLUMNS)
    w = Window.partitionBy(*LEAD_KEY).orderBy(
        F.col("version").desc_nulls_last(), F.col("etl_loaded_at").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in REPORT_COLUMNS],
    )
    return narrow.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_versions(facts: DataFrame) -> DataFrame:
    """One row per (client_id, lead_id): greatest version, then latest etl_loaded_at.

    Identical rows are interchangeable, so copies in the log never change the result.
    """
    w = Window.partitionBy(*LEAD_KEY).orderBy(
        F.col("version").desc_nulls_last(), F.col("etl_loaded_at").desc_nulls_last(), *_tie_break()
    )
    return facts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_into_snapshot(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of fact rows into a current-lead snapshot.

    The newer version wins, then the later load; on a full tie the snapshot's
    row is kept, so merging the same batch twice changes nothing.
    """
    both = snapshot.select(*FACT_COLUMNS).withColumn("_src", F.lit(0)).unionByName(
        batch.select(*FACT_COLUMNS).withColumn("_src", F.lit(1))
    )
    w = Window.partitionBy(*LEAD_KEY).orderBy(
        F.col("version").desc_nulls_last(),
        F.col("etl_loaded_at").desc_nulls_last(),
        F.col("_src").asc(),
        *_tie_break(),
    )
    return both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_src")

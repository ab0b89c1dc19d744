"""Registry and landing tables, read as Parquet from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tasks per task slot when pages are dealt out: enough that no slot waits long for the last task.
TASKS_PER_SLOT = 4


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it has fewer input splits than slots.

    Cleaning and flattening are CPU-bound per record; a landing table stored as a
    few large files would otherwise run in a few tasks.  On large inputs the
    scan already has more splits than slots and nothing changes.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def deal_pages(pages: DataFrame) -> DataFrame:
    """Deal landed pages evenly to tasks before their records are flattened.

    A page holds from none to hundreds of records, and files that were landed together
    hold pages of like size.  With one task per file, most task slots would wait for the
    file with the fullest pages.  Large inputs keep at least as many tasks as their scan.
    """
    slots = pages.sparkSession.sparkContext.defaultParallelism
    return pages.repartition(max(TASKS_PER_SLOT * slots, pages.rdd.getNumPartitions()), "page_id")

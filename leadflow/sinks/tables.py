"""Parquet table writers for the fact log, dimensions, state and report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Append rows; an empty input writes nothing.  Partitioned appends are rebalanced as above."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in df, leaving all others intact.

    Rows are rebalanced by the partition columns first, so a partition folder
    gets few files; AQE splits an oversized (hot tenant) partition over several
    tasks instead of sending it to one.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .format(fmt)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )

"""The BI CSV dialect: ';'-separated UTF-8 with a BOM, CRLF lines, minimal '"' quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = "﻿"


def write_bi_csv(df: DataFrame, path: str, columns: list[str], folder_col: str) -> None:
    """Write df's columns as BI CSV, one folder per value of folder_col.

    Rows are rebalanced by folder, so a folder gets few files and a hot
    tenant's folder is split over several tasks by AQE.

    NULL and '' are written empty; a field is quoted only when it holds ';',
    '"', CR or LF; the first header name carries the BOM so every file starts
    with it.
    """
    out = df.select(F.col(folder_col).alias("_folder"), *[F.col(c).cast("string").alias(c) for c in columns])
    out = out.withColumnRenamed(columns[0], BOM + columns[0])
    (
        out.hint("rebalance", "_folder")
        .write.mode("overwrite")
        .partitionBy("_folder")
        .option("sep", ";")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\r\n")
        .option("encoding", "UTF-8")
        .csv(path)
    )

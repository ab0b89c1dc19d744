"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadflow.sources.tables import read_table


def read_texts(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A text table of the tables folder."""
    return read_table(spark, tables_dir, name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


#: Rows that Spark sends to a Python function at once.  Its own default of 10,000 whole texts
#: takes tens of megabytes, several times over, in the executor and in each Python worker.
ROWS_IN = 1024


def send_small_batches(spark: SparkSession) -> None:
    """Let the session send at most ``ROWS_IN`` rows at once; a smaller setting stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_IN:
        spark.conf.set(key, ROWS_IN)


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply a function to each Arrow batch of the rows; it may return any number of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = function(batch)
            if out is not None and out.num_rows:
                yield out

    send_small_batches(df.sparkSession)
    return df.mapInArrow(run, schema)


#: Rows that ``map_rows`` returns at once.
ROWS_OUT = 1024


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType) -> DataFrame:
    """Apply a function to the rows of each partition, in their order; it reads and returns tuples."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out_schema = to_arrow_schema(schema)
        found = function(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        while rows := list(islice(found, ROWS_OUT)):
            columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), out_schema)]
            yield pa.RecordBatch.from_arrays(columns, schema=out_schema)

    send_small_batches(df.sparkSession)
    return df.mapInArrow(run, schema)


def text_values(column: pa.Array) -> Iterator[str]:
    """The texts of an Arrow column one at a time, null as the empty text."""
    for value in column:
        yield value.as_py() or ""


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write a table and read it again, so that joins with it know its real size.

    Spark sends it to the other side if it is small, and splits hot keys if it is not;
    neither works for a side that is aggregated by the join key in the same stage.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: Tables made on the driver are broadcast up to this size and joined by key beyond it.
MAX_BROADCAST_ROWS = 500_000


def sent_if_small(stored_keys: DataFrame) -> DataFrame:
    """A stored table of keys, marked to be sent to all tasks if it has few rows.

    That saves moving the texts it is joined with; with more rows Spark chooses.
    """
    return F.broadcast(stored_keys) if stored_keys.count() <= MAX_BROADCAST_ROWS else stored_keys


def driver_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of rows planned on the driver, broadcast in joins if it has few rows."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= MAX_BROADCAST_ROWS else table

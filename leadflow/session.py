"""Session settings and the shared work folder.

Jobs that write (fact log appends, dimension refreshes, exports) put their
output under the folder the cluster names in ``spark.checkpoint.dir``, which on
a cluster is shared storage that survives executor loss.  Callers may pass an
explicit output folder instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """All timestamps in this package are UTC instants; text renders them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh one if none is configured and all runs on one machine."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="leadflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/leadflow/{purpose}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate result once and cut its lineage.

    Uses a reliable checkpoint under the checkpoint folder, so the result
    survives executor loss and later plans that use it several times do not
    re-run the large inputs it came from.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Compute a result once by writing it under the checkpoint folder and reading it again.

    Unlike a checkpoint, the table has its real size afterwards.  Loops that join their own
    results need that: size estimates multiply with every join, until planning never ends.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_on_disk(df: DataFrame) -> DataFrame:
    """Persist a result that several later steps (or the caller) read.

    Stored serialized in memory and spilled to local disk when memory is short,
    so the rows are computed once without large heap objects; blocks lost with
    an executor are recomputed from the plan.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)

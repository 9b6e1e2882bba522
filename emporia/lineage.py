"""Materialising intermediate results that are read more than once or built iteratively.

Everything lands in the folder the session names in ``spark.checkpoint.dir`` (or through
``SparkContext.setCheckpointDir``), which every executor can reach, so a lost executor costs no
recomputation.  A local session that names none gets a temporary folder; a cluster session must
name one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(df: DataFrame) -> str | None:
    """The checkpoint folder of the frame's session, if one is named."""
    sc = df.sparkSession.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and all executors can write to and read from."""
    found = checkpoint_dir(spark.range(0))
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("name a shared folder in spark.checkpoint.dir")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="emporia-"))
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once, its lineage cut by a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` computed once as compressed Parquet in the shared folder, and read back (in any row order)."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

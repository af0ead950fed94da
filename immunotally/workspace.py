"""Where jobs put what they write: a folder under the session's checkpoint
directory, which a cluster points at shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    When it is unset and Spark runs in local mode, a fresh temporary folder
    is set as the checkpoint directory; on a cluster an unset directory is an
    error, since a machine-local folder would not survive the loss of an
    executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="immunotally-ckpt-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of the job ``name``."""
    root = checkpoint_folder(spark).rstrip("/")
    return f"{root}/immunotally/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the checkpoint directory."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_once(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept as Parquet in a scratch folder: several
    times smaller than a checkpoint, and readers fetch only the columns they use."""
    path = scratch_folder(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

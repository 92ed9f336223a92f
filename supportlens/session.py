"""Session helpers: the shared work folder that jobs write intermediate tables to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh local folder is made
    and registered as the checkpoint folder. On a cluster the setting is
    required: executors must all see the folder.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if path:
        return path
    context = spark.sparkContext
    path = context.getConf().get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if path:
        return path
    if not (context.master or "").startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can read and write")
    path = tempfile.mkdtemp(prefix="supportlens-")
    context.setCheckpointDir(path)
    return context.getCheckpointDir() or path


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Registers the shared folder for ``DataFrame.checkpoint`` unless one is set already."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(spark))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written once to a new folder under the shared folder and read from there."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Lets Spark remove the shuffle files of each query at its end, not when the driver next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, before)

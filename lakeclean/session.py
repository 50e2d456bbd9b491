"""Written intermediates of jobs in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path; the session setting is the only
    source. When the session has no such setting a ``RuntimeError`` is raised, so jobs never
    fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/lakeclean-work/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of the session within this block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List files that are read or streamed within this block in a few tasks per core.

    Spark lists paths in one task each, which takes far longer than the listing where there are
    thousands of small files. The session's setting is put back afterwards.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _setting(spark, name, str(min(int(spark.conf.get(name)), 4 * spark.sparkContext.defaultParallelism))):
        yield


@contextmanager
def single_use(spark: SparkSession) -> Iterator[None]:
    """Free the shuffle files of frames that are built within this block as soon as their job ends.

    Spark otherwise keeps them until its driver collects garbage, so that jobs in a row add up on disk.
    """
    with _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield


def reuse(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once for several consumers.

    Branches of one plan that read the same table are pruned to different columns, so Spark
    cannot share their scans; an aggregate used twice would re-read and re-parse its input.
    The intermediate is instead checkpointed (written once to the shared checkpoint folder,
    lineage cut, safe if an executor is lost) and every consumer reads that copy. Meant for
    aggregates whose size does not grow with the raw rows (per day, per month, per value).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate as Parquet under the shared folder and read it back.

    Later steps then start from the written copy: lineage is cut, the rows are computed
    once, and they survive the loss of any executor. Shuffle files behind the copy are freed at once.
    """
    path = work_path(df.sparkSession, name)
    with single_use(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

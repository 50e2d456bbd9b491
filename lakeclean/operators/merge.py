"""Upserts into Parquet tables: merge a batch into a stored table, latest version winning.

The merged rows are written beside the stored ones and replace them as a whole, so a job that
dies leaves the old table or the new one (``lakeclean.sources.changes``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeclean.operators.history import latest_per_key
from lakeclean.sources.changes import Change, Folder
from lakeclean.sources.files import read_parquet, write_table


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored at ``path``. A first write that died leaves files without a table."""
    return any("=" in n or n == "_SUCCESS" or n.endswith(".parquet") for n in Folder(spark, path).names())


def merge_latest(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 combine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Union the stored rows with the batch and keep the best row per key under ``order``.

    On a full tie the stored row stays, so applying a batch twice changes nothing.
    ``combine`` may add per-key columns computed over all candidates (before the pick).
    """
    tagged = batch.withColumn("_incoming", F.lit(1))
    if stored is not None:
        tagged = stored.withColumn("_incoming", F.lit(0)).unionByName(tagged)
    if combine is not None:
        tagged = combine(tagged)
    best = latest_per_key(tagged, keys, list(order) + [F.col("_incoming").asc()])
    return best.drop("_incoming")


def upsert_parquet(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[Column],
                   combine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Merge ``batch`` into the Parquet table at ``path`` (created when absent); return it."""
    if not path_exists(spark, path):
        write_table(merge_latest(None, batch, keys, order, combine), path)
        return read_parquet(spark, path)
    change = Change(spark, path)
    old = [n for n in change.table.names() if n.endswith(".parquet")]
    merge_latest(read_parquet(spark, path), batch, keys, order, combine).write.parquet(change.new)
    change.apply(old, change.written())
    return read_parquet(spark, path)


def touched_partitions(stored: DataFrame, batch: DataFrame, keys: Sequence[str], partition_col: str) -> list:
    """Partition values a merge of ``batch`` must rewrite: those the batch's rows fall in,
    and those where any of the batch's keys is stored now (a key whose partition value
    changed leaves its old partition).

    Only the key and partition columns of the stored table are read. The result has one
    value per partition, a short list however large the table is.
    """
    in_batch = batch.select(partition_col)
    holding = stored.select(*keys, partition_col).join(batch.select(*keys).distinct(), list(keys), "left_semi")
    return [r[0] for r in in_batch.unionByName(holding.select(partition_col)).distinct().collect()]


def upsert_partitioned_parquet(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                               partition_col: str,
                               merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Merge ``batch`` into the Parquet table at ``path``, partitioned by ``partition_col``,
    rewriting only the partitions the batch touches (``touched_partitions``).

    ``merge(stored, batch)`` returns one row per key from the stored rows (``None`` when the
    table does not exist yet) and the batch, for example ``merge_latest`` with an ordering.

    Stored rows of those partitions are read by partition pruning, merged with the batch and
    written beside them, and then replace them; every other partition is neither read nor
    written, so a daily batch costs a few partitions, not the table. A partition that loses all
    its rows goes.
    """
    if not path_exists(spark, path):
        write_table(merge(None, batch), path, partition_by=[partition_col])
        return read_parquet(spark, path)
    change = Change(spark, path)
    stored = read_parquet(spark, path)
    touched = touched_partitions(stored, batch, keys, partition_col)
    if not touched:
        return stored
    cond = F.col(partition_col).isin([v for v in touched if v is not None])
    if None in touched:
        cond = F.coalesce(cond, F.lit(False)) | F.col(partition_col).isNull()
    merge(stored.where(cond), batch).write.partitionBy(partition_col).parquet(change.new)
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    folders = {names.getPartitionPathString(partition_col, None if v is None else str(v)) for v in touched}
    change.apply(sorted(folders & set(change.table.names())), change.written(partitioned=True))
    return read_parquet(spark, path)

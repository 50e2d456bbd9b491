"""Ranking operators: top-k with ties per group, and global order statistics without a
single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, partition_cols: Sequence[str], order_by: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` within their group is at most ``k`` (ties at the cut are kept).

    A ``rank() <= k`` filter is planned with a per-partition group limit before the shuffle,
    so a hot group ships only its local top rows, not all of its rows.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def value_order_counts(df: DataFrame, value: str, buckets: int = 64, relative_error: float = 0.001) -> DataFrame:
    """For each distinct non-NULL ``value``: how many rows hold it and how many hold a smaller one.

    Returns ``value``, ``n_equal``, ``n_less`` and ``n_total``. A plain window over the whole
    table would run in one task; instead distinct values are cut into ``buckets`` ranges by
    approximate quantiles (a handful of numbers on the driver), each range is ordered in its
    own task, and range totals (one row per range) give each range its offset.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n_equal"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(counts.select(F.col(value).cast("double").alias("v")).approxQuantile("v", probs, relative_error)))
    bucket = F.lit(0)
    for i, cut in enumerate(cuts):
        bucket = F.when(F.col(value).cast("double") > F.lit(cut), F.lit(i + 1)).otherwise(bucket)
    tagged = counts.withColumn("_bucket", bucket)
    totals = tagged.groupBy("_bucket").agg(F.sum("n_equal").alias("_bucket_rows"))
    tw = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("_offset", F.coalesce(F.sum("_bucket_rows").over(tw), F.lit(0)))
                     .withColumn("n_total", F.sum("_bucket_rows").over(Window.partitionBy(F.lit(1)))))
    within = Window.partitionBy("_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = tagged.withColumn("_within", F.coalesce(F.sum("n_equal").over(within), F.lit(0)))
    return (ranked.join(F.broadcast(offsets.select("_bucket", "_offset", "n_total")), "_bucket")
                  .select(value, "n_equal", (F.col("_offset") + F.col("_within")).alias("n_less"), "n_total"))

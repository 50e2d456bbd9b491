"""Exact order statistics per group computed from value histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(df: DataFrame, group_cols: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Per group, the smallest value ``d`` such that at least half the rows are ``<= d``.

    Rows are first folded into a (group, value, count) histogram with map-side partial
    aggregation, so a hot group costs one row per distinct value rather than one per row;
    only the histogram is ordered.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy(*group_cols)
    cum = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn("_tot", F.sum("_n").over(wall))
    return (cum.where(F.col("_cum") * 2 >= F.col("_tot"))
               .groupBy(*group_cols).agg(F.min(value).alias(out)))

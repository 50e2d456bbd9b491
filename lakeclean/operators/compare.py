"""Exact comparison of two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that two tables hold in different numbers, with ``copies_before`` and ``copies_after``.

    Both tables have the same columns, in any order. Rows are equal if all their values are; NULL equals
    NULL. One group-by over both compares them, and repeats are added up before they are shuffled.
    """
    if set(before.columns) != set(after.columns):
        raise ValueError(f"columns differ: {sorted(set(before.columns) ^ set(after.columns))}")
    columns, counts = before.columns, ["copies_before", "copies_after"]
    sides = [df.select(*columns, *[F.lit(int(i == side)).alias(c) for i, c in enumerate(counts)]) for side, df in enumerate((before, after))]
    return (sides[0].unionByName(sides[1]).groupBy(*columns).agg(*[F.sum(c).alias(c) for c in counts])
            .where(F.col("copies_before") != F.col("copies_after")))

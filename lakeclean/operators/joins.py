"""Joins with an explicit size check on the small side, orphan detection and as-of lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A table is broadcast only when both the optimizer's estimate and the measured size of its
# rows are at most this many bytes. Beyond it the join is left to the planner (sort-merge,
# with adaptive execution splitting skewed partitions).
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (no job is run).

    Estimates come from file sizes, which for compressed Parquet can be several times
    smaller than the rows in memory, so they only gate the measurement below.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _value_bytes(field) -> Column:
    """Bytes a value of ``field`` takes in memory: text and binary by length, fixed-width
    types by width, nested values by the length of their JSON text."""
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, (T.StringType, T.BinaryType)):
        size = F.octet_length(c)
    elif isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
        size = F.octet_length(F.to_json(c))
    elif isinstance(t, T.DecimalType):
        size = F.lit(16)
    else:
        size = F.lit(8)
    return F.coalesce(size, F.lit(0)).cast("bigint")


def measured_bytes(df: DataFrame) -> int:
    """The in-memory size of ``df``'s rows in bytes, measured by one aggregate job: every
    value's width or length plus a fixed per-row overhead."""
    per_row = F.lit(16).cast("bigint")
    for field in df.schema.fields:
        per_row = per_row + _value_bytes(field)
    total = df.select(F.sum(per_row).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast only when ``df``'s rows are proven to fit in ``max_bytes``.

    The optimizer's estimate is checked first (no job); only a table it puts under the
    limit is measured, so the measuring job never scans a large table. A table over the
    limit on either check is returned unhinted and joined by shuffle (adaptive execution
    may still broadcast it at run time under its own threshold).
    """
    if estimated_bytes(df) > max_bytes:
        return df
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


def attach_categories(products: DataFrame, categories: DataFrame, key: str = "category_id") -> DataFrame:
    """Add every category column to each product row by ``key``, keeping unmatched rows.

    ``categories`` must hold one row per ``key`` (as the cleaned category feed does), so
    the result has exactly the rows of ``products``. The category table is broadcast only
    when its checked size allows.
    """
    return products.join(broadcast_if_small(categories), key, "left")


def find_orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``child`` whose non-NULL key has no match in ``parent`` (anti join).

    Swap the arguments to find parents that no child uses. NULL keys are never orphans.
    """
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return child.where(cond).join(parent.select(*keys).distinct(), list(keys), "left_anti")


def validity_segments(versions: DataFrame, key: str, start: str, end: str, rank_cols: Sequence[str]) -> DataFrame:
    """Cut each key's time axis into disjoint segments, each won by one version.

    A version is valid on day ``d`` when ``start <= d`` and ``end`` is NULL or ``>= d``. Where
    several are valid the one that is greatest in ``rank_cols`` wins. Segments are built per
    key from the boundaries (starts and day-after-ends); versions per key are few, so this
    is a small per-key computation. Result columns: ``key``, ``seg_start``, ``seg_end``
    (NULL = open) and the winner's ``rank_cols`` plus every other version column.
    """
    v = versions.where(F.col(start).isNotNull())
    bounds = (v.select(key, F.col(start).alias("b"))
              .unionByName(v.where(F.col(end).isNotNull() & (F.col(end) >= F.col(start)))
                           .select(key, F.date_add(F.col(end), 1).alias("b")))
              .distinct())
    w = Window.partitionBy(key).orderBy("b")
    segs = bounds.withColumn("seg_end", F.date_sub(F.lead("b").over(w), 1)).withColumnRenamed("b", "seg_start")
    # A version covers a whole segment when it starts on or before the segment start and does
    # not end before the segment ends.
    covered = segs.alias("s").join(
        v.alias("v"),
        (F.col(f"s.{key}") == F.col(f"v.{key}"))
        & (F.col(f"v.{start}") <= F.col("s.seg_start"))
        & (F.col(f"v.{end}").isNull() | (F.col(f"v.{end}") >= F.col("s.seg_start"))),
        "inner",
    ).select("s.seg_start", "s.seg_end", "v.*")
    order = [F.col(c).desc_nulls_last() for c in rank_cols]
    wk = Window.partitionBy(key, "seg_start").orderBy(*order)
    return covered.withColumn("_rn", F.row_number().over(wk)).where("_rn = 1").drop("_rn")


def as_of_lookup(facts: DataFrame, segments: DataFrame, key: str, day: str,
                 max_broadcast_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Left-join each fact to the segment of its key containing ``day`` (at most one).

    Segments are disjoint per key, so no fact row is duplicated and no second shuffle is
    needed to pick a winner. The segment side is broadcast only when its row count is checked
    to be small; otherwise the equi-join on ``key`` shuffles and adaptive execution splits a
    hot key's partition.
    """
    seg = broadcast_if_small(segments.withColumnRenamed(key, "_seg_key"), max_broadcast_bytes)
    cond = ((F.col(key) == F.col("_seg_key")) & (F.col(day) >= F.col("seg_start"))
            & (F.col("seg_end").isNull() | (F.col(day) <= F.col("seg_end"))))
    return facts.join(seg, cond, "left").drop("_seg_key", "seg_start", "seg_end")

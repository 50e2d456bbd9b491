"""Exact duplicate texts, found by sorting contents.

Every text is normalised (each run of white space becomes one space) and the rows are
range-partitioned by content at splitters that Spark samples from the data, then sorted
within each partition, on disk where needed. Equal texts end up next to each other, and
comparing each row's full content with its neighbour's finds the groups. The sort key opens
with the first characters and a digest of the content, so that the samples, which meet in
Spark's driver, stay small however long the texts are.

A text that makes up a large share of all rows would land in one partition. Rows therefore
carry a slice number, a hash of their id, as second sort key: the splitters may cut a large
group between its slices. Each sorted slice yields its smallest id and its number of rows, and
only these few rows per text are combined across slices, by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeclean.session import written

SLICES = 128
PREFIX = 40


def normalised(text: Column) -> Column:
    """Text with each run of spaces and control characters 0x09 to 0x0D as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def exact_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the smallest ``doc_id`` is kept; of rows that also share the
    id, one. Rows without an id come last and are kept only if no row of their group has an
    id. Only the two named columns are read, so other columns may have any name.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("content"))
    spread = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("doc_id"))
    rows = (rows.withColumn("slice", F.pmod(spread, F.lit(SLICES)).cast("short"))
            .withColumn("text_sha256", F.sha2(F.col("content").cast("binary"), 256)))
    rows = rows.withColumn("opening", F.substring("content", 1, PREFIX))
    placed = rows.repartitionByRange("opening", "text_sha256", "slice").sortWithinPartitions(
        "opening", "text_sha256", "slice", "content", F.col("doc_id").asc_nulls_last())
    in_order = Window.partitionBy("opening", "text_sha256", "slice", "content").orderBy(F.col("doc_id").asc_nulls_last())
    piece = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    members = written(placed.select("doc_id", "text_sha256", "slice", F.row_number().over(in_order).alias("place"),
                                    F.first("doc_id").over(piece).alias("least"), F.count("*").over(piece).alias("n")), "content-order")
    # One row per text and slice from here on, so a window over a text stays small. The first slice that
    # holds the smallest id holds the row that stays.
    whole = Window.partitionBy("text_sha256").orderBy(F.col("least").asc_nulls_last(), "slice")
    every = whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pieces = (members.where("place = 1")
              .select("text_sha256", "slice", F.first("least").over(every).alias("keep_id"), F.sum("n").over(every).alias("group_size"),
                      (F.row_number().over(whole) == 1).alias("leads")))
    return (members.join(pieces, ["text_sha256", "slice"])
            .select("doc_id", "keep_id", "group_size", (F.col("leads") & (F.col("place") == 1)).alias("kept"), "text_sha256"))

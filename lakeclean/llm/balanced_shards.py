"""Shards balanced in bytes, words and rows at once, with equal texts kept together.

Equal texts form a group, and a group has a size in each measure: a vector. Vectors are
packed into the shards from the largest down, each where the dot product of its vector and the
shard's free capacity is highest, so a group of many short texts goes where rows are missing
and one long text goes where bytes are.

A corpus has far too many groups to place them one by one. Only groups that hold more than
``1 / UNITS`` of the corpus in some measure, at most ``UNITS`` for each measure, are placed by
themselves. The others are first thrown together into some thousands of units of like sized
texts, by hash, and the units are placed. So what Spark's driver packs is bounded, however
large the corpus. A group that no single shard could hold is cut into units of its own rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeclean.session import written

UNITS, MOVES = 4096, 1000
MEASURES = ["size", "words", "rows"]
_BUCKET_ROWS = 200_000


def pack(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each vector. Columns are measures; every shard may take an equal part of each.

    Once all are placed, single vectors move on while that brings the shards closer to equal, at
    first in all measures alike, then more and more in the first one.
    """
    need = vectors / np.maximum(vectors.sum(axis=0), 1) * shards
    free, out = np.ones((shards, vectors.shape[1])), np.zeros(len(vectors), np.int64)
    for i in np.argsort(-need.max(axis=1), kind="stable").tolist():
        out[i] = np.argmax(free @ need[i])
        free[out[i]] -= need[i]
    for weight in (1, 10, 100) if len(vectors) else ():
        weights = np.array([weight, *[1] * (vectors.shape[1] - 1)])
        for _ in range(MOVES):
            worst = int(np.argmax(free ** 2 @ weights))
            own = np.flatnonzero(out == worst)
            # What a move changes in the squared distances from equal shards, halved.
            here = ((free[out] - free[worst] + need) * need) @ weights
            away = ((free[worst] - free + need[own][:, None]) * need[own][:, None]) @ weights
            here[own], away[:, worst] = 0, 0
            i, at = int(np.argmin(here)), worst
            if len(own) and away.min() < here[i]:
                i, at = (int(x) for x in np.unravel_index(np.argmin(away), away.shape))
                i, gain = int(own[i]), away.min()
            else:
                gain = here[i]
            if gain > -1e-10:
                break
            free[out[i]] += need[i]
            free[at] -= need[i]
            out[i] = at
    return out


def balance(documents: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: ``doc_id``, ``size``, ``words``, ``text_crc32``, ``text_sha256``, ``shard`` and ``slot``.

    ``size`` is the text's bytes and one for its end mark; NULL texts count as empty. ``shard``
    runs from 0 to ``shards`` - 1, and ``slot`` numbers the rows of a shard from 0 without gaps.
    Rows of equal text share a shard unless they are more than a shard's part of all rows, words or
    bytes. Repeated rows and rows without an id are placed like any others.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = written(documents.select(F.col(doc_id).alias("doc_id"), content.alias("text")).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")), "text-sizes")
    # The place in the file tells rows apart that share an id or have none.
    part = F.regexp_extract(F.col("_metadata.file_name"), r"^part-\d+", 0)
    rows = rows.withColumn("spread", F.xxhash64("doc_id", part, F.col("_metadata.row_index")))
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.sum("rows").alias("rows")]
    groups = written(rows.withColumn("rows", F.lit(1)).groupBy("text_sha256").agg(F.max("size").alias("each"), *sums), "text-groups")
    total = groups.agg(*sums).first().asDict()
    share = F.greatest(*[F.col(m) / F.lit(max(total[m] or 0, 1)) for m in MEASURES])
    large = groups.where(share * UNITS > 1).select("text_sha256", (share * shards > 1).alias("cut"))
    large = F.broadcast(large)  # fewer than UNITS rows for each measure

    # A unit: a large group, a slice of a group that has to be cut, or small groups of like size.
    hashed = F.pmod(F.xxhash64("text_sha256"), F.lit(UNITS))
    kind = F.log2(F.col("size").cast("double")).cast("int")
    unit = (F.when(F.col("cut"), F.concat("text_sha256", F.lit("-"), F.pmod("spread", F.lit(UNITS))))
            .when(F.col("cut").isNotNull(), F.col("text_sha256")).otherwise(F.concat_ws("-", kind, hashed)))
    placed = rows.join(large, "text_sha256", "left").withColumn("unit", unit).drop("cut")
    units = placed.withColumn("rows", F.lit(1)).groupBy("unit").agg(*sums).orderBy("unit").toPandas()
    found = documents.sparkSession.createDataFrame(
        list(zip(units["unit"].tolist(), pack(units[MEASURES].to_numpy(np.float64), shards).tolist(), strict=True)), "unit string, shard int")
    placed = placed.join(F.broadcast(found), "unit").drop("unit")

    # Slots: rows are numbered within buckets of a shard, and each bucket starts where the last one ended.
    buckets = max(1, (total["rows"] or 0) // (shards * _BUCKET_ROWS))
    placed = placed.withColumn("bucket", F.pmod("spread", F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "bucket").count().select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy(F.col("doc_id").asc_nulls_last(), "text_sha256"))
    return (placed.withColumn("place", within).join(starts, ["shard", "bucket"])
            .select("doc_id", "size", "words", "text_crc32", "text_sha256", "shard", (F.col("start") + F.col("place") - 1).alias("slot")))

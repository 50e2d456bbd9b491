"""Near-duplicate texts by SimHash fingerprints, linked within a few differing bits.

A fingerprint has 64 bits: bit i is set if it is set in over half of the hashes of the
text's shingles. Two fingerprints that differ in at most three bits differ in at most one
bit in one of their 32-bit halves. So each half is looked up, together with the values one
bit away from it, in a table of all halves, and the complete distance of each match is
checked. Texts with equal fingerprints take part once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeclean.operators.graph import connected_components
from lakeclean.session import written

HASH_SEED = 42
MAX_DISTANCE = 3
_COUNT_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint of a text's lower-case words; 0 if there are none.

    A text with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, last = [0, *ends[:-1]], min(shingle_words, len(words)) - 1
    counts, n = np.zeros(64, np.int64), len(words) - last
    for at in range(0, n, _COUNT_AT_ONCE):
        to = min(n, at + _COUNT_AT_ONCE)
        hashes = np.array([xxh64_intdigest(joined[a:b - 1], HASH_SEED)
                           for a, b in zip(starts[at:to], ends[at + last:to + last], strict=True)], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3) -> DataFrame:
    """One row per input row: ``doc_id`` and ``fingerprint`` (long). NULL counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], pa.int64())
            yield pa.record_batch([batch.column(0), found], names=["doc_id", "fingerprint"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _half(number: Column) -> Column:
    """One 32-bit half of the fingerprint, the lower or the upper."""
    return F.when(number == 0, F.col("fingerprint").bitwiseAND(0xFFFFFFFF)).otherwise(F.shiftrightunsigned("fingerprint", 32))


def links(prints: DataFrame) -> DataFrame:
    """Pairs ``src`` > ``dst`` of distinct fingerprints that differ in up to three bits.

    Of two halves one bit apart, one has a bit that the other lacks. Clearing the set bits of
    each half one by one therefore finds every such pair, from one side only.
    """
    halves = (prints.select("fingerprint", F.explode(F.array(F.lit(0), F.lit(1))).alias("half"))
              .withColumn("value", _half(F.col("half"))))
    near = F.transform(F.sequence(F.lit(0), F.lit(31)),
                       lambda i: F.col("value").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), i))))
    asked = halves.select(F.col("fingerprint").alias("other"), "half", F.explode(F.array_distinct(
        F.concat(F.array("value"), near))).alias("value"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return (asked.join(halves, ["half", "value"])
            .where((F.col("fingerprint") != F.col("other")) & (distance <= MAX_DISTANCE))
            .select(F.greatest("fingerprint", "other").alias("src"), F.least("fingerprint", "other").alias("dst")))


def near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the row's own
    included. Rows without an id keep their place and get the component of their fingerprint,
    which is NULL if no row of it has an id.
    """
    prints = written(fingerprints(documents, text, doc_id, shingle_words), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    found = connected_components(links(groups))
    joined = groups.join(found.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
    root = F.coalesce("component", "fingerprint")
    least = joined.groupBy(root.alias("component")).agg(F.min("least").alias("component_id"))
    labels = joined.select("fingerprint", root.alias("component")).join(least, "component").drop("component")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")

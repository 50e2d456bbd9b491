"""Word passages that occur more than once, found through a compacted de Bruijn graph.

The edges of the graph are windows of ``window`` consecutive words; two edges meet where
one window continues in the next. Most edges belong to long paths without branches, and
keeping each edge as a row would multiply the corpus. So consecutive windows of a document
that share a seed, the ``seed_words``-word group with the smallest hash among those in the
window, are compacted into one path segment. Equal windows have equal seeds, which leaves
three cases, settled by joins on the segments' hashes:

* a segment occurs again as a whole: all of its windows are repeated;
* its seed occurs in no other segment: none of them is;
* its seed also lies in different segments, so paths branch here: the windows of one
  occurrence of each such segment are read again at their source coordinates and compared
  one by one.

Every word that a repeated window covers is then removed from its document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeclean.llm.words import blocks, runs, slice_hashes
from lakeclean.session import written

WINDOW, SEED_WORDS = 35, 8
_KEY = ["doc_id", "text_hash"]


def _least_in_reach(values: np.ndarray, n: int) -> np.ndarray:
    """Minimum of each n consecutive values, by doubling the reach."""
    out, reach = values, 1
    while reach < n:
        step = min(reach, n - reach)
        out = np.minimum(out[:-step], out[step:])
        reach += step
    return out


def _segments(window: int, seed_words: int):
    """For each document its path segments: first window, number of windows, seed and content hash."""
    low = np.uint64(0xFFFFFFFF)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in blocks(batch, "text"):
                n = len(words.starts)
                at = np.flatnonzero(np.arange(n) + window <= np.repeat(words.first[1:], words.counts))
                if not len(at):
                    continue
                grams = np.arange(n - seed_words + 1)
                seeds = slice_hashes(words.hashes, grams, grams + seed_words)
                # The upper half of the hash decides; among equals, the leftmost place.
                place = _least_in_reach((seeds & ~low) | grams.astype(np.uint64), window - seed_words + 1)[at] & low
                text = words.text_of()[at]
                cuts = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (text[1:] != text[:-1]))))
                count = np.diff(np.append(cuts, len(at)))
                start = at[cuts]
                source = pa.array(text[cuts])
                yield pa.record_batch([
                    rows.column(0).take(source), rows.column(1).take(source),
                    pa.array((start - words.first[text[cuts]]).astype(np.int32)), pa.array(count.astype(np.int32)),
                    pa.array(seeds[place[cuts].astype(np.int64)].view(np.int64)),
                    pa.array(slice_hashes(words.hashes, start, start + count + window - 1).view(np.int64))],
                    names=[*_KEY, "start", "windows", "seed", "content"])
    return run


def _single_windows(window: int):
    """Hash and place of each window of the listed segments, read from their source text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in blocks(batch, "text"):
                wanted = rows.column(3)
                items, text = wanted.flatten(), np.repeat(np.arange(rows.num_rows), wanted.value_lengths().to_numpy(zero_copy_only=False))
                start, count = (items.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                at = np.repeat(start - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
                text = np.repeat(text, count)
                begin = at + words.first[text]
                yield pa.record_batch([
                    rows.column(0).take(pa.array(text)), rows.column(1).take(pa.array(text)),
                    pa.array(at.astype(np.int32)), pa.array(np.repeat(items.field(2).to_numpy(zero_copy_only=False), count)),
                    pa.array(slice_hashes(words.hashes, begin, begin + window).view(np.int64))],
                    names=[*_KEY, "start", "once", "hash"])
    return run


def _remove(window: int):
    """Drop the words that the listed runs of windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in blocks(batch, "text"):
                n, spans = len(words.starts), rows.column(2)
                text = np.repeat(np.arange(rows.num_rows), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                items = spans.flatten()
                start = words.first[text] + items.field(0).to_numpy().astype(np.int64)
                edges = np.bincount(start, minlength=n + 1) - np.bincount(
                    start + items.field(1).to_numpy() + window - 1, minlength=n + 1)
                keep = np.cumsum(edges)[:n] == 0
                data, kept, removed = words.data.tobytes(), [], []
                for i in range(rows.num_rows):
                    own = slice(words.first[i], words.first[i + 1])
                    kept.append(b" ".join([data[a:b] for a, b in zip(
                        words.starts[own][keep[own]].tolist(), words.ends[own][keep[own]].tolist(), strict=True)]))
                    removed.append(int((~keep[own]).sum()))
                yield pa.record_batch([rows.column(0), pa.array(words.counts.astype(np.int64)),
                                       pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                      names=["doc_id", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeats(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW,
                   seed_words: int = SEED_WORDS) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if a window that covers it has a word sequence that also starts at any other
    place of the table, the same document included. Words left are joined by one space.
    NULL texts count as empty. Repeated rows repeat each other's text, so all of them lose it.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("text_hash", F.xxhash64("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    keys = f"doc_id {id_type}, text_hash long"
    segments = written(rows.select(*_KEY, "text").mapInArrow(
        _segments(window, seed_words), f"{keys}, start int, windows int, seed long, content long"), "path-segments")

    contents = written(segments.groupBy("seed", "content").agg(
        F.count("*").alias("n"), F.min(F.struct(*_KEY, "start", "windows")).alias("at")), "path-contents")
    repeated = (segments.join(contents.where("n > 1").select("content", "seed"), ["content", "seed"])
                .select(*_KEY, "start", "windows"))

    branching = contents.groupBy("seed").count().where("count > 1").select("seed")
    # Listed per source text, which bounds a list by the length of that text.
    wanted = (contents.join(branching, "seed").select("at.doc_id", "at.text_hash", "at.start", "at.windows", (F.col("n") == 1).alias("once"))
              .groupBy(*_KEY).agg(F.collect_list(F.struct("start", "windows", "once")).alias("wanted")))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in _KEY]
    singles = written(rows.alias("a").join(wanted.alias("b"), same).select("a.doc_id", "a.text_hash", "a.text", "b.wanted")
                      .mapInArrow(_single_windows(window), f"{keys}, start int, once boolean, hash long"), "single-windows")
    again = singles.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    met = singles.where("once").join(again, "hash").select(*_KEY, "start", F.lit(1).alias("windows"))

    spans = (repeated.unionByName(met).groupBy(*_KEY)
             .agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    return (rows.alias("a").join(spans.alias("b"), same, "left").select("a.doc_id", "a.text", "b.spans")
            .mapInArrow(_remove(window), f"doc_id {id_type}, n_words long, n_removed long, kept_text string"))

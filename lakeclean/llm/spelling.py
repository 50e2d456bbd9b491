"""Groups of words that differ in spelling, found through K-d trees over letter counts.

A word's letters are counted, whatever their order. One inserted or deleted letter changes
those counts by one in all, one replaced letter by two at most. So near words lie in a small
range of each other, and a K-d tree finds them: it halves the words at one letter's count
again and again, and a search skips every box that is further away than the range. Words are
searched per pair of lengths: among those of their own length, and among those one letter
longer. Only what is left has its letters compared in order.

Spark counts the words of all texts and searches the vocabulary in parallel. For each length, a
small tree that is fitted on a sample of the words cuts the space into cells; every word lies in one
cell and visits those other cells that its range reaches. Each cell is searched by one task. The
sample only shapes the cells: all words are searched and none is missed.

Counts above two are held as two, which never makes two words seem further apart than they
are, so that all counts of a word fit 64 bits: one for "at least one", one for "at least two".
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeclean.llm.words import as_strings, blocks
from lakeclean.session import written

NOT_LETTERS = np.ones(256, bool)
for _low, _high in (b"AZ", b"az"):
    NOT_LETTERS[_low:_high + 1] = False
NOT_LETTERS[0x80:] = False
_LATIN = 0xC3  # first byte of the code points U+00C0 to U+00FF
_BLOCK_BYTES = 1 << 23
_DIMENSIONS, _LEAF, _PAIRS = 32, 64, 1 << 21


def latin_only(data: np.ndarray) -> np.ndarray:
    """Bytes of texts with a space for every character beyond U+00FF or below U+00C0 that is not ASCII."""
    latin = data == _LATIN
    latin[1:] |= latin[:-1]
    return np.where((data < 0x80) | latin, data, 0x20).astype(np.uint8)


def count_words(documents: DataFrame, text: str, shortest: int) -> DataFrame:
    """Occurrences ``n`` of every ``word`` of at least ``shortest`` letters: runs of A-Z, a-z and U+00C0 to U+00FF."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in blocks(batch, "text", _BLOCK_BYTES, lower=True, gaps=NOT_LETTERS, prepare=latin_only):
                found = as_strings(words, NOT_LETTERS)
                counts = pc.value_counts(found.filter(pc.greater_equal(pc.utf8_length(found), shortest)))
                yield pa.record_batch([counts.field(0).cast(pa.string()), counts.field(1)], names=["word", "n"])

    return (documents.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as a table of code points."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(table: np.ndarray) -> np.ndarray:
    """Counts of all letters of each word in 64 bits. The letters beyond a to z share six dimensions."""
    kind = np.where(table < 0x80, table - ord("a"), 26 + table % (_DIMENSIONS - 26)).astype(np.int64)
    counts = np.bincount((np.arange(len(table))[:, None] * _DIMENSIONS + kind).ravel(), minlength=len(table) * _DIMENSIONS).reshape(-1, _DIMENSIONS)
    bits = np.uint64(1) << np.arange(2 * _DIMENSIONS, dtype=np.uint64)
    return np.concatenate((counts >= 1, counts >= 2), axis=1) @ bits


@dataclass(frozen=True)
class Box:
    """Part of the space: the bits that all of its words share, and which ones they are."""

    fixed: int = 0
    bits: int = 0

    def half(self, bit: int, on: bool) -> Box:
        """The words whose ``bit`` is set, or not. No letter occurs twice that does not occur once."""
        also = bit - _DIMENSIONS if on else bit + _DIMENSIONS
        own = 1 << bit | (1 << also if 0 <= also < 2 * _DIMENSIONS else 0)
        return Box(self.fixed | own, self.bits | own if on else self.bits & ~own)

    def within(self, counts: np.ndarray, reach: int) -> np.ndarray:
        """Which words are at most ``reach`` away from the box."""
        return np.bitwise_count((counts ^ np.uint64(self.bits)) & np.uint64(self.fixed)) <= reach


def split(counts: np.ndarray) -> int | None:
    """The bit that halves the words best, None if all are equal."""
    share = np.unpackbits(np.ascontiguousarray(counts).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").mean(axis=0)
    best = int(np.argmin(np.abs(share - 0.5)))
    return best if 0 < share[best] < 1 else None


def cells(sample: np.ndarray, size: float, box: Box = Box()) -> list[Box]:
    """Cut the space into boxes of about ``size`` of the sampled words each."""
    bit = split(sample) if len(sample) > max(size, 1) else None
    if bit is None:
        return [box]
    on = (sample >> np.uint64(bit) & np.uint64(1)).astype(bool)
    return cells(sample[~on], size, box.half(bit, False)) + cells(sample[on], size, box.half(bit, True))


def search(points: np.ndarray, asking: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a point and an asking word whose letter counts are at most ``reach`` apart, as places."""
    stack = [(Box(), np.arange(len(points)), np.arange(len(asking)))]
    while stack:
        box, own, near = stack.pop()
        bit = split(points[own]) if len(own) > _LEAF and len(near) else None
        if bit is not None:
            on = (points[own] >> np.uint64(bit) & np.uint64(1)).astype(bool)
            for side, inside in ((False, own[~on]), (True, own[on])):
                half = box.half(bit, side)
                stack.append((half, inside, near[half.within(asking[near], reach)]))
            continue
        step = max(1, _PAIRS // max(1, len(own)))
        for at in range(0, len(near), step):
            part = near[at:at + step]
            a, b = np.nonzero(np.bitwise_count(points[own][:, None] ^ asking[part][None, :]) <= reach)
            yield own[a], part[b]


def _halves(table: np.ndarray, head: int, tail: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first ``head`` letters and of those from ``tail`` on."""
    def hashed(part: np.ndarray) -> np.ndarray:
        out = np.zeros(len(part), np.uint64)
        for i in range(part.shape[1]):
            out = out * np.uint64(0x9E3779B97F4A7C15) + part[:, i] + np.uint64(1)
        return out
    return hashed(table[:, :head]), hashed(table[:, tail:])


def one_edit(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Which rows of two letter tables are exactly one replaced or one inserted letter apart."""
    n = shorter.shape[1]
    if longer.shape[1] == n:
        return (longer != shorter).sum(axis=1) == 1
    ahead, behind = longer[:, :n] == shorter, (longer[:, 1:] == shorter)[:, ::-1]
    same = [np.where(x.all(axis=1), n, np.argmin(x, axis=1)) for x in (ahead, behind)]
    return same[0] + same[1] >= n


def near_in_order(points: np.ndarray, asking: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words one edit apart, given as letter tables; ``asking`` words are as long or one letter shorter.

    One edit leaves the first or the second half of a word as it is, which is compared first.
    """
    n, extra = asking.shape[1], points.shape[1] - asking.shape[1]
    (head, tail), (head_asked, tail_asked) = _halves(points, n // 2, n // 2 + extra), _halves(asking, n // 2, n // 2)
    for a, b in search(letter_counts(points), letter_counts(asking), 1 if extra else 2):
        alike = (head[a] == head_asked[b]) | (tail[a] == tail_asked[b])
        a, b = a[alike], b[alike]
        for at in range(0, len(a), step := max(1, _PAIRS // max(1, points.shape[1]))):
            i, j = a[at:at + step], b[at:at + step]
            good = one_edit(points[i], asking[j])
            yield i[good], j[good]


def near_words(vocabulary: DataFrame, cell_words: int = 20_000, sample_words: int = 20_000) -> DataFrame:
    """Every ordered pair of words of a ``vocabulary`` (distinct ``word``, ``n``) one edit apart, summed up per word.

    Columns: ``word``, ``n_near`` and ``best``, the near word of largest ``n`` (ties: the smallest)
    as a struct of ``minus_n`` and ``word``. Words without a near word have no row. ``cell_words``: about how many words one task searches; ``sample_words``:
    how many words shape the cells of one length at most.
    """
    spark = vocabulary.sparkSession
    rows = vocabulary.withColumn("length", F.length("word"))
    totals = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    # Words of the lengths that need several cells, chosen by hash: at most about ``sample_words`` of each length.
    many = {n: min(1.0, sample_words / count) for n, count in totals.items() if count > cell_words}
    chosen = F.lit(False)
    for n, share in many.items():
        chosen = chosen | ((F.col("length") == n) & (F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000)))
    sample = rows.where(chosen).select("length", "word").toArrow() if many else None
    plan = {n: [Box()] for n in totals}
    for n in many:
        words = letter_counts(letters(sample.filter(pc.equal(sample["length"], n))["word"].to_pylist()))
        plan[n] = cells(words, cell_words / totals[n] * len(words))
    shared = spark.sparkContext.broadcast(plan)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word to its own cell, to later cells of its length, and to cells of words one letter longer."""
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for n in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == n))
                counts = letter_counts(letters(part.column(0).to_pylist()))
                home = np.full(len(counts), -1)
                for target, reach in ((n, 2), (n + 1, 1)):
                    for i, box in enumerate(shared.value.get(target, [])):
                        at = np.flatnonzero(box.within(counts, reach) & ((home < 0) | (target != n)))
                        if target == n:
                            home[box.within(counts, 0)] = i
                        if len(at):
                            yield pa.record_batch([*(c.take(pa.array(at)) for c in part.columns), pa.array(np.full(len(at), target), pa.int32()),
                                                   pa.array(np.full(len(at), i), pa.int32()), pa.array((home[at] == i) & (target == n))],
                                                  names=["word", "n", "length", "target", "cell", "home"])

    def meet(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lengths, home = table["length"].to_numpy(), table["home"].to_numpy()
        own = np.flatnonzero(home)
        found = []
        if len(own):
            points = letters(table["word"].take(pa.array(own)).to_pylist())
            for asking in (own, np.flatnonzero(~home & (lengths == points.shape[1])), np.flatnonzero(lengths < points.shape[1])):
                if len(asking):
                    for a, b in near_in_order(points, letters(table["word"].take(pa.array(asking)).to_pylist())):
                        found.append(np.stack((own[a], asking[b])))
                        if asking is not own:
                            found.append(found[-1][::-1])
        one, other = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        names = np.array(table["word"].to_pylist(), object)
        # Per word its best near word: sorted by word, then falling n, then the near word.
        place = np.argsort(np.argsort(names, kind="stable"))
        order = np.lexsort((place[other], -table["n"].to_numpy()[other], one))
        one, other = one[order], other[order]
        first = np.flatnonzero(np.append(True, one[1:] != one[:-1])) if len(one) else np.zeros(0, np.int64)
        return pa.table({"word": pa.array(names[one[first]], pa.string()), "n_near": pa.array(np.diff(np.append(first, len(one))), pa.int64()),
                         "minus_n": pa.array(-table["n"].to_numpy()[other[first]], pa.int64()), "near": pa.array(names[other[first]], pa.string())})

    sent = rows.select("word", "n", "length").mapInArrow(send, "word string, n long, length int, target int, cell int, home boolean")
    return (sent.groupBy("target", "cell").applyInArrow(meet, "word string, n_near long, minus_n long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", F.col("near").alias("word"))).alias("best")))


def spelling_groups(documents: DataFrame, text: str = "text", shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Words of all texts with the spelling that they probably stand for.

    A word is a run of letters A-Z, a-z and U+00C0 to U+00FF, with only A to Z lower-cased, that has at least
    ``shortest`` letters and occurs ``least`` times or more. Two words are near if one inserted, deleted or replaced
    letter turns one into the other. A word's ``form`` is its most frequent near word (ties: the smallest), if that
    occurs at least ``times`` as often, else NULL. ``times`` is above 1, so forms lead to ever more frequent words and end at the ``root``.

    Columns: ``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root``. NULL and empty texts hold no words.
    """
    vocabulary = written(count_words(documents, text, shortest).where(F.col("n") >= least), "vocabulary")
    rows = vocabulary.join(near_words(vocabulary), "word", "left")
    stands = F.when(-F.col("best.minus_n") >= times * F.col("n"), F.col("best"))
    rows = written(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), stands["word"].alias("form"), (-stands["minus_n"]).alias("form_n")), "near-words")

    # Each round doubles the way that a word has come towards its root.
    links = rows.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        links = written(links, "spelling-roots")
        if links.where("moved").isEmpty():
            break
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
    return (rows.join(links.drop("moved"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

"""Language model of any order with interpolated modified Kneser-Ney smoothing.

Words and runs of words are counted by Spark over all training texts: each task adds up
what it sees, and packed, sorted counts are exchanged by key range, so that frequent words
cost no more than rare ones. The model is a set of sorted arrays in the shared folder, one
table for each length of runs. A run's id is its place in its table. Words are sorted by
hash; the key of a longer run joins the ids of the two runs that it consists of, the one
without its last word (its context) and the one without its first (its ending). Workers
memory-map the arrays to score texts; nothing of the model passes through Spark's driver but
its sizes and discounts.

Every text is its words followed by one end mark. Before the first word stand start marks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeclean.llm.shared_arrays import PACKED, SortedTable, add_up, in_parts, merge, merge_parts, narrow, part_of, save
from lakeclean.llm.words import Words, blocks, sums_by_text
from lakeclean.session import single_use, work_path

END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end mark among word hashes
_SPREAD, _GATHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_FLUSH = 4_000_000
_BLOCK_BYTES = 1 << 20


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of consecutive texts, an end mark after each, and the bounds of the texts."""
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END)
    ends = np.zeros(len(out), bool)
    ends[first[1:] - 1] = True
    out[~ends] = words.hashes
    return out, first


def _counting(keys_of: Callable[[], Callable[[Words], np.ndarray]], parts: int):
    """Count the keys of all texts of a task, handing on what has been added up now and then."""
    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for keys, counts in merge(held):
            yield from in_parts(keys, counts, part_of(keys, parts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_in, held, size = keys_of(), [], 0
        for batch in batches:
            for _, words in blocks(batch, "text", _BLOCK_BYTES, lower=True):
                keys, counts = np.unique(keys_in(words), return_counts=True)
                held.append((keys, counts.astype(np.uint64)))
                size += len(keys)
                if size > _FLUSH:
                    held = list(merge(held))
                    size = sum(len(keys) for keys, _ in held)
                    if size > _FLUSH // 2:
                        yield from packed(held)
                        held, size = [], 0
        yield from packed(held)
    return run


def _histogram(counts: np.ndarray) -> np.ndarray:
    """How many values are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def discounts(n: np.ndarray) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and 3 or more, from the numbers of keys seen 1 to 4 times.

    Where a number is 0, as in tiny corpora, the discount is half the count.
    """
    n1, n2, n3, n4 = map(float, n)
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    found = [0.0] + [k - (k + 1) * y * above / here if here and above else k / 2
                     for k, here, above in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.clip(found, 0, [0, 0.95, 1.95, 2.95])


@dataclass
class NgramModel:
    """What describes the arrays in ``folder``; small, whatever the size of the corpus.

    ``sizes`` and ``discounts`` have one entry for each length of runs, from single words on.
    ``rest`` is what discounting takes from all words.
    """

    folder: str
    sizes: list[list[int]]
    texts: int
    tokens: int
    discounts: list[np.ndarray]
    rest: float

    @property
    def types(self) -> int:
        return sum(self.sizes[0])


def _sizes(rows: list, parts: int, value: str) -> list[int]:
    found = {r["part"]: r[value] for r in rows}
    return [found.get(i, 0) for i in range(parts)]


class _Ids:
    """Ids of the runs that end at each token: their places among all runs of a length, -1 for unseen ones."""

    def __init__(self, folder: str, sizes: list[list[int]]):
        self.tables = [SortedTable(folder, f"runs{n}", own) for n, own in enumerate(sizes, 1)]

    def __call__(self, hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
        """One array for each length of runs."""
        found = [self._find(self.tables[0], hashes, np.ones(len(hashes), bool))]
        for shorter, table in zip(self.tables, self.tables[1:], strict=False):
            context, keys = _joined(found[-1], first, int(shorter.offsets[-1]))
            found.append(self._find(table, keys, (context >= 0) & (found[-1] >= 0)))
        return found

    @staticmethod
    def _find(table: SortedTable, keys: np.ndarray, possible: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(possible)
        at = at[np.argsort(keys[at])]
        out = np.full(len(keys), -1, np.int64)
        out[at] = table.find(keys[at])
        return out


def _spare(start: int) -> tuple[np.uint64, np.uint64]:
    """Bits of an id up to ``start``, and those that two such ids leave free in a key."""
    bits = max(1, start.bit_length())
    return np.uint64(bits), np.uint64(64 - 2 * bits)


def _joined(ids: np.ndarray, first: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Context of each token, and the key of the run of context and token. ``start``: id of start marks.

    Keys are spread evenly. Their lowest bits stay free, so that sorted keys lie close together and pack well.
    """
    context = np.append(start, ids[:-1])
    context[first[:-1]] = start
    bits, free = _spare(start)
    return context, (context.astype(np.uint64) << bits | ids.astype(np.uint64) & (np.uint64(1) << bits) - np.uint64(1)) * _SPREAD << free


def _parted(keys: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the context and the ending that each key joins."""
    bits, free = _spare(start)
    both = keys * _GATHER >> free
    return both >> bits, both & (np.uint64(1) << bits) - np.uint64(1)


def fit(training: DataFrame, text: str = "text", folder: str | None = None, parts: int | None = None, order: int = 2) -> NgramModel:
    """Count all training texts and write the model's arrays to ``folder``.

    ``order``: length of the longest runs, two or more; a word's chance depends on ``order`` - 1
    words before it. ``folder`` is new and shared by all workers (by default one under the
    checkpoint folder). ``parts`` should grow with the corpus: one part of the counts must fit a
    worker's memory. It defaults to the number of shuffle partitions. NULL texts count as empty:
    one end mark each.
    """
    if order < 2:
        raise ValueError("order must be two or more")
    spark = training.sparkSession
    folder = folder or work_path(spark, "ngram-model")
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = training.select(F.col(text).alias("text"))
    sizes: list[list[int]] = []
    texts = size = 0

    def keys_of(known: list[list[int]]) -> Callable[[], Callable[[Words], np.ndarray]]:
        def opened() -> Callable[[Words], np.ndarray]:
            ids = _Ids(folder, known) if known else None

            def keys(words: Words) -> np.ndarray:
                hashes, first = tokens(words)
                return _joined(ids(hashes, first)[-1], first, sum(known[-1]))[1] if ids else hashes
            return keys
        return opened

    def save_runs(n: int):
        def run(table: pa.Table) -> pa.Table:
            part, keys, counts = merge_parts(table)
            save(folder, f"runs{n}-keys-{part:05d}", keys)
            if n in (1, order):
                save(folder, f"runs{n}-counts-{part:05d}", narrow(counts))
            ends = int(counts[keys == END].sum()) if n == 1 else 0
            return pa.table({"part": [part], "n": [len(keys)], "tokens": [int(counts.sum(dtype=np.int64))], "texts": [ends],
                             "seen": [_histogram(counts).tolist()]})
        return run

    for n in range(1, order + 1):
        with single_use(spark):
            found = (rows.mapInArrow(_counting(keys_of(sizes[:]), parts), PACKED).groupBy("part")
                     .applyInArrow(save_runs(n), "part long, n long, tokens long, texts long, seen array<long>").collect())
        sizes.append(_sizes(found, parts, "n"))
        if n == 1:
            texts, size = sum(r["texts"] for r in found), sum(r["tokens"] for r in found)
        if n < order and sum(sizes[-1]) >= 1 << 32:
            raise ValueError(f"more distinct runs of {n} words than 32-bit ids")
    taken = [discounts(np.sum([r["seen"] for r in found] or [[0] * 4], axis=0))]

    def sides(n: int, own: np.ndarray, bounds: np.ndarray):
        """Hand on what runs of n words say of the runs they consist of.

        Per context: how often it goes on, and how many of its runs are seen once, twice and more
        often. Per ending: in how many runs it is one. The longest runs are seen as often as they
        were counted, shorter ones as often as they are endings.
        """
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = SortedTable(folder, f"runs{n}", sizes[n - 1])
            for batch in batches:
                for part in batch.column(0).to_pylist():
                    if not own[part]:
                        continue
                    contexts, endings = _parted(table.array("keys", part), sum(sizes[n - 2]))
                    counts = np.asarray(table.array("counts" if n == order else "ends", part))[:len(contexts)].astype(np.uint64)  # without the start marks
                    context = np.column_stack((counts, *(np.minimum(counts, 3) == k for k in (1, 2, 3)), np.zeros(len(contexts)))).astype(np.uint64)
                    ending = np.zeros((len(contexts), 5), np.uint64)
                    ending[:, 4] = 1
                    ids, sums = add_up(np.concatenate((contexts, endings)), np.concatenate((context, ending)))
                    yield from in_parts(ids, sums, np.searchsorted(bounds, ids, "right") - 1)
        return run

    def save_sides(n: int, bounds: np.ndarray, minus: np.ndarray):
        """Per run of n words: how often it is an ending, how often it goes on, and what discounting takes from that."""
        def run(table: pa.Table) -> pa.Table:
            part, ids, sums = merge_parts(table, 5)
            at = (ids - np.uint64(bounds[part])).astype(np.int64)
            length = bounds[part + 1] - bounds[part]
            ends, goes_on, less = np.zeros(length, np.uint64), np.zeros(length, np.uint64), np.zeros(length, np.float32)
            ends[at], goes_on[at], less[at] = sums[:, 4], sums[:, 0], sums[:, 1:4] @ minus[1:]
            save(folder, f"runs{n}-ends-{part:05d}", narrow(ends))
            save(folder, f"runs{n}-next-{part:05d}", narrow(goes_on))
            save(folder, f"runs{n}-taken-{part:05d}", less)
            kinds = np.bincount(np.minimum(ends, 3).astype(np.int64), minlength=4)[1:]
            return pa.table({"seen": [_histogram(ends).tolist()], "kinds": [kinds.tolist()]})
        return run

    kinds = np.zeros(3)
    for n in range(order, 1, -1):
        bounds = np.cumsum([0, *sizes[n - 2]])
        bounds[-1] += 1  # the start marks follow the last run
        with single_use(spark):
            found = (spark.range(0, parts, 1, parts).mapInArrow(sides(n, np.array(sizes[n - 1]), bounds), PACKED).groupBy("part")
                     .applyInArrow(save_sides(n - 1, bounds, taken[0]), "seen array<long>, kinds array<long>").collect())
        taken.insert(0, discounts(np.sum([r["seen"] for r in found] or [[0] * 4], axis=0)))
        kinds = np.sum([r["kinds"] for r in found] or [[0] * 3], axis=0)
    rest = float(kinds @ taken[0][1:]) / max(1, sum(sizes[1])) if found else 1.0
    return NgramModel(folder, sizes, texts, size, taken, rest)


class Scorer:
    """Log probabilities of tokens, read from the memory-mapped arrays."""

    def __init__(self, model: NgramModel):
        self.model = model
        self.ids = _Ids(model.folder, model.sizes)
        self.runs = self.ids.tables
        self.contexts = [SortedTable(model.folder, f"runs{n}", [*own[:-1], own[-1] + 1]) for n, own in enumerate(model.sizes[:-1], 1)]

    @staticmethod
    def _look_up(table: SortedTable, places: np.ndarray, *kinds: str) -> list[np.ndarray]:
        """Values of each kind at places in any order; 0 where the place is -1."""
        order = np.argsort(places)
        order = order[np.searchsorted(places[order], 0):]
        found = []
        for kind in kinds:
            found.append(np.zeros(len(places)))
            found[-1][order] = table.take(kind, places[order])
        return found

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per token: its training count, base and model log10 probability; and the texts' bounds."""
        m = self.model
        hashes, first = tokens(words)
        ids = self.ids(hashes, first)
        count, ends = self._look_up(self.runs[0], ids[0], "counts", "ends")
        base = np.log10((count + 1) / (m.tokens + m.types + 1))
        # Single words: in how many different pairs a word comes second.
        chance = np.maximum(ends - m.discounts[0][np.minimum(ends, 3).astype(int)], 0) / max(1, sum(m.sizes[1]))
        chance += m.rest / (m.types + 1)
        for n in range(2, len(m.sizes) + 1):
            context = _joined(ids[n - 2], first, sum(m.sizes[n - 2]))[0]
            if not m.tokens:
                context[:] = -1
            goes_on, taken = self._look_up(self.contexts[n - 2], context, "next", "taken")
            seen, = self._look_up(self.runs[n - 1], ids[n - 1], "counts" if n == len(m.sizes) else "ends")
            own = np.maximum(seen - m.discounts[n - 1][np.minimum(seen, 3).astype(int)], 0)
            chance = np.where(goes_on > 0, (own + taken * chance) / np.maximum(goes_on, 1), chance)
        return count, base, np.log10(chance), first


def score(documents: DataFrame, model: NgramModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row with the log10 probabilities of its whole text.

    Columns: ``doc_id``, ``n_tokens`` (words and one end mark), ``n_known`` (tokens seen in
    training), ``base_score`` (add-one word frequencies), ``score`` (this model) and
    ``perplexity`` (per token). NULL texts count as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            for rows, words in blocks(batch, "text", _BLOCK_BYTES, lower=True):
                count, base, log, first = scorer(words)
                n, total = np.diff(first), sums_by_text(log, first)
                yield pa.record_batch([rows.column(0), pa.array(n.astype(np.int64)),
                                       pa.array(sums_by_text(count > 0, first).astype(np.int64)),
                                       pa.array(sums_by_text(base, first)), pa.array(total), pa.array(10 ** (-total / n))],
                                      names=["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, perplexity double")

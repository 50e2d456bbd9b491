"""Benchmark questions inside documents, also when their numbers or names were changed.

Benchmark items and documents are brought to a template: lower-case words, with typed
placeholders for numbers, for names and for units after a number. A name is a word that all
texts together write with a capital more often than without, so that a word has the same
symbol wherever it stands. Windows of template words are matched by hash. A match counts only
if its slots are consistent: throughout the passage, each number, name or unit of the item
must correspond to one value in the document, so that a re-parameterised question is caught
and a chance match of patterns is not. Passages that consist mostly of slots, and very short
items, have no pattern of their own and are matched word for word. As any text may hold a few words in
a row, a very short item must also stand alone, as a sentence or line of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeclean.llm.shared_arrays import PACKED, SortedTable, add_up, in_parts, merge_parts, part_of, save
from lakeclean.llm.words import BETWEEN_TERMS, LOWER_ASCII, Words, blocks, slice_hashes
from lakeclean.session import work_path, written

WINDOW = 13
SHORTEST_PATTERN = 5
_HELD_WORDS, _BLOCK_BYTES = 500_000, 1 << 17
# Units of measure, time and money that may follow a number.
UNITS = ("mm cm m km in inch inches ft foot feet yd yards mi mile miles mg g kg lb lbs oz ounces pounds t tons ml cl l "
         "liters litres gallons s sec seconds min minutes h hour hours day days week weeks month months year years "
         "kmh mph percent dollar dollars usd euro euros eur cent cents degrees").split()

_ENDS_SENTENCE = np.zeros(256, np.int64)
_ENDS_SENTENCE[list(b".!?:;)\n|\"")] = 1
_NUMBER, _NAME, _UNIT = (np.uint64(i) for i in (1, 2, 3))


def _word_hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return slice_hashes(data, np.append(0, ends[:-1]), ends)


_UNIT_HASHES = np.sort(_word_hashes(UNITS))


def _capital(words: Words) -> np.ndarray:
    initial = words.data[words.starts]
    return (initial >= ord("A")) & (initial <= ord("Z"))


def _lower(words: Words) -> np.ndarray:
    return Words(LOWER_ASCII[words.data], words.starts, words.ends, words.first).hashes


@dataclass
class StoredSet:
    """A set of 64-bit hashes of any size, as sorted arrays in a shared folder. Tells which hashes it holds."""

    folder: str
    sizes: list[int]

    @cached_property
    def table(self) -> SortedTable:
        return SortedTable(self.folder, "set", self.sizes)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        order = np.argsort(hashes)
        out = np.zeros(len(hashes), bool)
        out[order] = self.table.find(hashes[order]) >= 0
        return out


def store_set(hashes: DataFrame, name: str) -> StoredSet:
    """Store the distinct values of the column ``hash``, each part of their range by one task."""
    spark = hashes.sparkSession
    folder, parts = work_path(spark, name), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def store(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        save(folder, f"set-keys-{part:05d}", np.sort(table["hash"].to_numpy().view(np.uint64)))
        return pa.table({"part": pa.array([part], pa.int32()), "n": pa.array([table.num_rows], pa.int64())})

    # The same ranges as in ``part_of``: the upper half of the bits, scaled to the number of parts.
    part = F.shiftrightunsigned(F.shiftrightunsigned("hash", 32) * parts, 32).cast("int")
    found = hashes.select("hash").distinct().withColumn("part", part).groupBy("part").applyInArrow(store, "part int, n long").collect()
    sizes = {r["part"]: r["n"] for r in found}
    return StoredSet(folder, [sizes.get(i, 0) for i in range(parts)])


def find_names(texts: DataFrame) -> StoredSet:
    """Words of the column ``text`` that are written with a capital more often than without."""
    spark = texts.sparkSession
    folder, parts = work_path(spark, "names"), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Capitals count 1 and others -1; as unsigned numbers they still add up to the right sum.
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        for batch in batches:
            for _, words in blocks(batch, "text", _BLOCK_BYTES, gaps=BETWEEN_TERMS):
                own = add_up(_lower(words), np.where(_capital(words), 1, -1).astype(np.int64).view(np.uint64))
                keys, counts = add_up(np.concatenate((keys, own[0])), np.concatenate((counts, own[1])))
                if len(keys) > _HELD_WORDS:
                    yield from in_parts(keys, counts, part_of(keys, parts))
                    keys, counts = keys[:0], counts[:0]
        yield from in_parts(keys, counts, part_of(keys, parts))

    def store(table: pa.Table) -> pa.Table:
        part, keys, counts = merge_parts(table)
        keys = keys[counts.view(np.int64) > 0]
        save(folder, f"set-keys-{part:05d}", keys)
        return pa.table({"part": pa.array([part], pa.int32()), "n": pa.array([len(keys)], pa.int64())})

    sizes = {r["part"]: r["n"] for r in texts.mapInArrow(count, PACKED).groupBy("part").applyInArrow(store, "part int, n long").collect()}
    return StoredSet(folder, [sizes.get(i, 0) for i in range(parts)])


def openings(words: Words) -> np.ndarray:
    """For each word, and for the end, whether a text, sentence or line begins there."""
    out = np.zeros(len(words.starts) + 1, bool)
    out[words.first] = True
    if len(words.starts) > 1:
        ends = np.concatenate(([0], np.cumsum(_ENDS_SENTENCE[words.data])))
        out[1:-1] |= ends[words.starts[1:]] > ends[words.ends[:-1]]
    return out


def template(words: Words, lower: np.ndarray, names: StoredSet) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template symbols of consecutive texts: value, first word, end word, and bounds per text.

    ``lower``: hashes of the words' lower-case forms. Placeholders of one type in a row, such
    as the two parts of ``3.5`` or of a full name, are one symbol.
    """
    n = len(words.starts)
    initial = words.data[words.starts] if n else np.zeros(0, np.uint8)
    number = (initial >= ord("0")) & (initial <= ord("9"))
    opening = openings(words)[:n]
    values = np.where(number, _NUMBER, np.where(names(lower), _NAME, lower))
    after_number = np.append(False, number[:-1])[:n] & ~opening
    values[after_number & np.isin(lower, _UNIT_HASHES) & ~number] = _UNIT
    starts_symbol = np.ones(n, bool)
    starts_symbol[1:] = (values[1:] != values[:-1]) | (values[1:] > _UNIT)
    starts_symbol[words.first[:-1][words.counts > 0]] = True
    at = np.flatnonzero(starts_symbol)
    return values[at], at, np.append(at[1:], n), np.searchsorted(at, words.first)


def _windows(names: StoredSet, lengths: list[tuple[bool, int]] | None, known: Callable[[np.ndarray], np.ndarray] | None, window: int):
    """Rows for the windows of texts: id, whether word for word, whether alone, hash, length, place and slot values.

    ``lengths``: kinds and lengths of windows to look for; None for benchmark items, whose
    windows have the usual length, or the item's own where it is shorter. Where more than half
    of an item's window is slots, or the item is very short, its row is the hash of its words
    instead of its template. ``known`` tells which hashes are worth a row. A very short item has to be ``alone``; a
    document's words are if a sentence or line begins with them and another one after them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in blocks(batch, "text", _BLOCK_BYTES, gaps=BETWEEN_TERMS):
                lower = _lower(words)
                values, start, end, first = template(words, lower, names)
                filled = np.concatenate(([0], np.cumsum(values <= _UNIT)))
                size = np.diff(first)
                place, last = np.arange(len(values)), np.repeat(first[1:], size)
                found = []  # word for word, length, places, hashes
                if lengths is None:
                    own = np.repeat(np.minimum(size, window), size)
                    for n in np.unique(own).tolist():
                        at = place[(place + n <= last) & (own == n)]
                        at = at[(np.diff(words.first) > 1)[np.searchsorted(first, at, "right") - 1]]  # one word says nothing of its own
                        pattern = (2 * (filled[at + n] - filled[at]) <= n) & (n >= min(SHORTEST_PATTERN, window))
                        found.append((False, n, at[pattern], slice_hashes(values, at[pattern], at[pattern] + n)))
                        a, b = start[at[~pattern]], end[at[~pattern] + n - 1]
                        found += [(True, m, a[b - a == m], slice_hashes(lower, a[b - a == m], b[b - a == m])) for m in np.unique(b - a).tolist()]
                else:
                    last_word = np.repeat(words.first[1:], words.counts)
                    for literal, n in lengths:
                        if literal:
                            at = np.flatnonzero(np.arange(len(lower)) + n <= last_word)
                        else:
                            at = place[place + n <= last]
                            at = at[2 * (filled[at + n] - filled[at]) <= n]
                        found.append((literal, n, at, slice_hashes(lower if literal else values, at, at + n)))
                ids, literals, alone, hashes, sizes, places, slots = [], [], [], [], [], [], []
                opens = openings(words)
                text = LOWER_ASCII[words.data]
                for literal, n, at, hashed in found:
                    if known is not None:
                        good = known(hashed)
                        at, hashed = at[good], hashed[good]
                    bounds = words.first if literal else first
                    for i, h in zip(at.tolist(), hashed.tolist(), strict=True):
                        row = int(np.searchsorted(bounds, i, "right")) - 1
                        ids.append(row)
                        literals.append(literal)
                        alone.append(bool(size[row] < min(SHORTEST_PATTERN, window)) if lengths is None else bool(literal and opens[i] and opens[i + n]))
                        hashes.append(h)
                        sizes.append(n)
                        places.append(i - int(bounds[row]))
                        slots.append([] if literal else [
                            {"edge": (j == i) - (j == i + n - 1), "value": " ".join(
                                text[words.starts[k]:words.ends[k]].tobytes().decode() for k in range(start[j], end[j]))}
                            for j in range(i, i + n) if values[j] <= _UNIT])
                yield pa.record_batch([
                    rows.column(0).take(pa.array(ids, pa.int64())), pa.array(literals, pa.bool_()), pa.array(alone, pa.bool_()),
                    pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(sizes, pa.int32()), pa.array(places, pa.int32()),
                    pa.array(slots, pa.list_(pa.struct({"edge": pa.int32(), "value": pa.string()})))],
                    names=["id", "literal", "alone", "hash", "size", "place", "slots"])
    return run


def _compare(asked: Column, given: Column) -> Column:
    """What an item's slot and a document's slot hold, and whether they lie at a window's edge.

    A slot at the edge of a passage may have grown together with what stands beside it in the
    document, so there the values are equal if the document's begins or ends with the item's.
    """
    def padded(slot: Column) -> Column:
        return F.concat(F.lit(" "), slot["value"], F.lit(" "))

    same = (F.when(asked["edge"] > 0, F.endswith(padded(given), padded(asked)))
            .when(asked["edge"] < 0, F.startswith(padded(given), padded(asked))).otherwise(asked["value"] == given["value"]))
    return F.struct((asked["edge"] != 0).alias("edge"), asked["value"].alias("asked"), given["value"].alias("given"), same.alias("same"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                       item_text: str = "text", item_id: str = "item_id", window: int = WINDOW,
                       broadcast_hashes: int = 4_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, or holds in part.

    Columns ``doc_id``, ``item_id``, ``windows`` (matching windows) and ``changed`` (whether any
    slot differs from the item's). A passage matches from ``window`` template words on, or as a
    whole where the item is shorter. Items of fewer than five template words, and windows of
    which more than half are slots, match word for word only. Such a short item must also be a whole sentence or
    line of the document, and an item of one word is never found. NULL texts hold nothing; rows without an id give pairs with a NULL id.

    Document windows are checked against the benchmark's window hashes before they become rows.
    Those hashes are sent along while there are at most ``broadcast_hashes`` (32 MB); beyond that
    tasks look them up in sorted arrays in the shared folder.
    """
    names = find_names(documents.select(F.col(text).alias("text")).unionByName(benchmark.select(F.col(item_text).alias("text"))))

    def windows(df: DataFrame, key: str, content: str, *how) -> DataFrame:
        rows = df.select(F.col(key).alias("id"), F.col(content).alias("text"))
        kind = rows.schema["id"].dataType.simpleString()
        return rows.mapInArrow(_windows(names, *how, window), f"id {kind}, literal boolean, alone boolean, hash long, size int, place int, "
                                                              "slots array<struct<edge: int, value: string>>")

    items = written(windows(benchmark, item_id, item_text, None, None).dropDuplicates(["id", "literal", "hash", "place"]), "benchmark-windows")
    lengths = sorted((r[0], r[1]) for r in items.select("literal", "size").distinct().collect())
    distinct = items.select("hash").distinct()
    if 0 < distinct.count() <= broadcast_hashes:
        own = np.sort(np.array([r[0] for r in distinct.collect()], np.int64).view(np.uint64))

        def known(hashes: np.ndarray) -> np.ndarray:
            return own[np.minimum(np.searchsorted(own, hashes), len(own) - 1)] == hashes
    else:
        known = store_set(distinct, "benchmark-hashes")
    found = windows(documents, doc_id, text, lengths, known)
    matches = (found.alias("d").join(items.alias("i"), (F.col("d.hash") == F.col("i.hash")) & (F.col("d.literal") == F.col("i.literal")) & (~F.col("i.alone") | F.col("d.alone")))
               .select(F.col("d.id").alias("doc_id"), F.col("i.id").alias("item_id"), F.col("d.literal"), F.col("d.place"),
                       (F.col("d.place") - F.col("i.place")).alias("shift"), F.zip_with("i.slots", "d.slots", _compare).alias("pairs")))
    # One passage is one alignment of document and item, so a group is no longer than the item.
    passages = (matches.groupBy("doc_id", "item_id", "literal", "shift")
                .agg(F.countDistinct("place").alias("windows"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs")))
    # Slots within the passage are within one of its windows, too; only those at its own edges are left out.
    inner = F.filter("pairs", lambda p: ~p["edge"])
    consistent = F.size(F.array_distinct(F.transform(inner, lambda p: p["asked"]))) == F.size(inner)
    return (passages.where(consistent).groupBy("doc_id", "item_id")
            .agg(F.sum("windows").alias("windows"), F.min(F.exists("pairs", lambda p: ~p["same"])).alias("changed")))

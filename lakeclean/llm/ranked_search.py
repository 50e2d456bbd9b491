"""Ranked lexical search of many queries over all documents (BM25 in whole numbers).

Spark splits the documents; each task turns its texts, block by block, into inverted lists of
the terms that are asked for and answers every query over them, term-at-a-time and
document-at-a-time in one:

* the short lists of a query are added up at once into accumulators, a document's sum each;
* the accumulators then act as one more list, whose greatest sum bounds it, among the long
  lists. These are walked document by document in stretches. Lists that together cannot lift
  a document over the worst of the best found so far propose no documents; they are only
  looked up, by binary search, for documents that may still get there.

A first pass over the texts counts documents, terms and the documents that hold each asked
term, so scores follow from the whole collection. A task hands on its best documents per
query only, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakeclean.llm.words import BETWEEN_TERMS, Words, as_strings, blocks
from lakeclean.session import written

BLOCK_BYTES, STRETCH = 1 << 22, 512
_SALTS = 64


@dataclass
class Asked:
    """A block of queries: the distinct terms, and per query its key, id, term numbers and repeats."""

    terms: pa.Array
    keys: list[str]
    ids: list
    numbers: list[np.ndarray]
    repeats: list[np.ndarray]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    documents: int = 0
    size: int = 0


@dataclass
class Lists:
    """Inverted lists of a block of documents, one after the other in the order of terms."""

    places: np.ndarray
    values: np.ndarray
    first: np.ndarray
    bounds: np.ndarray


def _postings(words: Words, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term, document and occurrences, by term and then document, of the asked terms in a block."""
    found = pc.index_in(as_strings(words, BETWEEN_TERMS), value_set=terms)
    known = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
    texts = len(words.first) - 1
    keys, counts = np.unique(found.fill_null(0).to_numpy()[known].astype(np.int64) * texts + words.text_of()[known], return_counts=True)
    return keys // max(texts, 1), keys % max(texts, 1), counts


def _invert(words: Words, asked: Asked) -> Lists:
    terms, places, times = _postings(words, asked.terms)
    # Python's whole numbers, as the product may pass 64 bits before it is divided.
    length = np.array([25 + 75 * n * asked.documents // asked.size for n in words.counts.tolist()], np.int64)
    values = asked.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[places]))
    first = np.searchsorted(terms, np.arange(len(asked.terms) + 1))
    bounds = np.zeros(len(asked.terms), np.int64)
    held = np.flatnonzero(np.diff(first))
    if len(held):
        bounds[held] = np.maximum.reduceat(values, first[held])
    return Lists(places, values, first, bounds)


class Best:
    """The k best documents of one query so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.rows, self.floor = k, [], 1

    def add(self, scores: np.ndarray, ids: list) -> None:
        self.rows += [(-s, i is None, i) for s, i in zip(scores.tolist(), ids, strict=True)]
        self.rows = sorted(self.rows)[:self.k]
        if len(self.rows) == self.k:
            self.floor = -self.rows[-1][0]


def _accumulate(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum of several lists: ascending documents and their summed values."""
    places, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    sums = np.zeros(len(places), np.int64)
    np.add.at(sums, at, np.concatenate([v for _, v in parts]))
    return places, sums


def search_block(lists: Lists, numbers: np.ndarray, repeats: np.ndarray, ids: pa.Array, best: Best, short: int) -> None:
    """Answer one query over a block. Lists of up to ``short`` documents are summed beforehand."""
    sizes = lists.first[numbers + 1] - lists.first[numbers]
    if not sizes.any() or int(lists.bounds[numbers] @ repeats) < best.floor:
        return
    walked, added = [], []
    for number, times, size in zip(numbers.tolist(), repeats.tolist(), sizes.tolist(), strict=True):
        if size:
            own = slice(lists.first[number], lists.first[number + 1])
            (added if size <= short else walked).append((lists.places[own], lists.values[own] * times))
    if added:
        walked.append(_accumulate(added))
    walked = sorted(((int(v.max()), p, v) for p, v in walked), key=lambda one: one[0])
    below = np.cumsum([0, *(bound for bound, _, _ in walked)]).tolist()
    at = -1
    while True:
        # The first lists, which together stay below the worst of the best, propose no documents.
        proposing = next((i for i in range(len(walked)) if below[i + 1] >= best.floor), None)
        if proposing is None:
            return
        ahead = [p[(start := np.searchsorted(p, at, "right")):start + STRETCH] for _, p, _ in walked[proposing:]]
        ahead = [p for p in ahead if len(p)]
        if not ahead:
            return
        at = min(int(p[-1]) for p in ahead if len(p) == STRETCH) if any(len(p) == STRETCH for p in ahead) else max(int(p[-1]) for p in ahead)
        documents = np.unique(np.concatenate([p[:np.searchsorted(p, at, "right")] for p in ahead]))
        scores = np.zeros(len(documents), np.int64)
        for i in range(len(walked) - 1, -1, -1):
            _, places, values = walked[i]
            found = np.minimum(np.searchsorted(places, documents), len(places) - 1)
            scores += np.where(places[found] == documents, values[found], 0)
            alive = scores + below[i] >= best.floor
            documents, scores = documents[alive], scores[alive]
        if len(scores) > best.k:
            alive = scores >= np.partition(scores, -best.k)[-best.k]
            documents, scores = documents[alive], scores[alive]
        if len(scores):
            best.add(scores, ids.take(pa.array(documents)).to_pylist())


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, words in blocks(batch, "text", lower=True, gaps=BETWEEN_TERMS):
            yield pa.record_batch([rows.column(0).take(pa.array(words.text_of())), rows.column(1).take(pa.array(words.text_of())),
                                   as_strings(words, BETWEEN_TERMS).cast(pa.string())], names=["query", "id", "term"])


def _asked(terms: DataFrame) -> Asked:
    rows = terms.orderBy("query", "term").collect()
    words = sorted({r["term"] for r in rows})
    number = {w: i for i, w in enumerate(words)}
    ids, numbers, repeats = {}, {}, {}
    for r in rows:
        ids[r["query"]] = r["id"]
        numbers.setdefault(r["query"], []).append(number[r["term"]])
        repeats.setdefault(r["query"], []).append(r["times"])
    return Asked(pa.array(words, pa.large_string()), list(ids), list(ids.values()), [np.array(x) for x in numbers.values()], [np.array(x) for x in repeats.values()])


def _count(rows: DataFrame, asked: Asked) -> None:
    """Fill in what scores need to know of the whole collection."""
    terms = asked.terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, size = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for _, words in blocks(batch, "text", BLOCK_BYTES, lower=True, gaps=BETWEEN_TERMS):
                held += np.bincount(_postings(words, terms)[0], minlength=len(terms))
                documents += int((words.counts > 0).sum())
                size += len(words.starts)
        seen = np.flatnonzero(held)
        yield pa.record_batch({"term": pa.array([-2, -1, *seen.tolist()], pa.int64()), "n": pa.array([documents, size, *held[seen].tolist()], pa.int64())})

    counts = {r["term"]: r["n"] for r in rows.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    asked.documents, asked.size = counts.get(-2, 0), counts.get(-1, 0)
    asked.weights = np.array([math.floor(1000 * math.log((2 * asked.documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(terms))], np.int64)


def search(documents: DataFrame, queries: DataFrame, k: int = 10, text: str = "text", doc_id: str = "doc_id", query_text: str = "text",
           query_id: str = "item_id", short: int = 64, terms_at_once: int = 1_000_000) -> DataFrame:
    """The ``k`` best documents of each query: ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters and digits, and of any characters beyond ASCII; only A to Z are
    lower-cased. Only scores above 0 count, and equal scores rank by ``doc_id``, rows without
    one last. NULL and empty texts hold no terms: such documents are never found and such
    queries find nothing. Equal query rows are one query; different texts under one id are
    answered one by one. Only the named columns are read.

    Queries go to the tasks in blocks of about ``terms_at_once`` terms, which bounds what is
    broadcast; each block takes two passes over the documents. ``short`` sets which lists are
    summed beforehand and changes the speed, never the result.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    wanted = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).distinct()
    id_type, key_type = rows.schema["doc_id"].dataType.simpleString(), wanted.schema["id"].dataType.simpleString()
    named = wanted.select(F.sha2(F.concat_ws("|", F.col("id").isNull(), F.col("id").cast("string"), "text").cast("binary"), 256).alias("query"), "id", "text")
    terms = written(named.mapInArrow(_query_terms, f"query string, id {key_type}, term string")
                    .groupBy("query", "id", "term").agg(F.count("*").alias("times")), "query-terms")
    turns = -(-terms.count() // terms_at_once)
    schema = f"query string, id {key_type}, doc_id {id_type}, score long"

    def answers(asked: Asked):
        shared = documents.sparkSession.sparkContext.broadcast(asked)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = shared.value
            best = [Best(k) for _ in own.ids]
            for batch in batches:
                for part, words in blocks(batch, "text", BLOCK_BYTES, lower=True, gaps=BETWEEN_TERMS):
                    lists = _invert(words, own) if len(words.starts) else None
                    for numbers, repeats, found in zip(own.numbers, own.repeats, best, strict=True) if lists else ():
                        search_block(lists, numbers, repeats, part.column(0), found, short)
            yield pa.RecordBatch.from_pylist(
                [{"query": key, "id": one, "doc_id": r[2], "score": -r[0]} for key, one, found in zip(own.keys, own.ids, best, strict=True) for r in found.rows],
                pa.schema([("query", pa.string()), ("id", key_arrow), ("doc_id", doc_arrow), ("score", pa.int64())]))
        return run

    key_arrow, doc_arrow = to_arrow_type(wanted.schema["id"].dataType), to_arrow_type(rows.schema["doc_id"].dataType)
    found = documents.sparkSession.createDataFrame([], schema)
    for turn in range(turns):
        asked = _asked(terms.where(F.pmod(F.xxhash64("query"), F.lit(turns)) == turn))
        _count(rows, asked)
        found = found.unionByName(rows.mapInArrow(answers(asked), schema))
    order = [F.desc("score"), F.col("doc_id").asc_nulls_last()]
    # Best of a part of the tasks first, so that one query's rows never meet in one task unpruned.
    salted = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= k)
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
            .select(F.col("id").alias("query_id"), "rank", "doc_id", "score"))

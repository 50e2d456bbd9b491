"""Ranked search against scoring every document for every query. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from lakeclean.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, id string"
QUERY_SCHEMA = "item_id long, text string, doc_id string"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def rare_and_common(rng: random.Random, n: int) -> str:
    return " ".join(f"W{int(rng.paretovariate(0.6)) % 3000}é" for _ in range(n))


def expected(documents: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    bags = [(d[0], Counter(terms(d[1]))) for d in documents]
    n_documents, size = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    out = set()
    for item, text, *_ in queries:
        scored = []
        for doc_id, bag in bags:
            if bag:
                m = 25 + 75 * bag.total() * n_documents // size
                total = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                            for t in terms(text))
                if total > 0:
                    scored.append((-total, doc_id))
        out |= {(item, rank, doc_id, -total) for rank, (total, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def texts() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(3)
    rows = [rare_and_common(rng, rng.randrange(1, 80)) for _ in range(1500)]
    rows += [rows[7]] * 40 + [None, "", " .,; ", "w1é " * 9000, "Ünïcode straße"]
    queries = [rare_and_common(rng, rng.randrange(1, 12)) for _ in range(25)] + [rows[7], "w1é w1é w2é", "ünïcode Ünïcode", None, "", "nowhere"]
    return [(5000 - i, t, "clash", "clash") for i, t in enumerate(rows)], [(i, t, "clash") for i, t in enumerate(queries)]


@pytest.mark.parametrize(("short", "at_once"), [(64, 1_000_000), (0, 50), (10_000, 1_000_000)])
def test_best_documents_equal_those_of_a_full_scan(spark, texts, short, at_once):
    documents, queries = texts
    found = search(spark.createDataFrame(documents, SCHEMA).repartition(3), spark.createDataFrame(queries, QUERY_SCHEMA), short=short, terms_at_once=at_once)
    assert {tuple(r) for r in found.collect()} == expected(documents, queries, 10)


def test_repeated_rows_rows_without_id_and_equal_queries(spark):
    documents = spark.createDataFrame([(None, "red fox"), (2, "red fox"), (2, "red fox"), (3, "blue")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "fox"), (1, "fox"), (None, "blue")], "item_id long, text string")
    rows = search(documents, queries).collect()
    assert sorted((r.query_id or 0, r.rank, r.doc_id or 0) for r in rows) == [(0, 1, 3), (1, 1, 2), (1, 2, 2), (1, 3, 0)]


def test_empty_tables_find_nothing(spark):
    some, none = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(none, queries).count() == 0
    assert search(some, queries.limit(0)).count() == 0

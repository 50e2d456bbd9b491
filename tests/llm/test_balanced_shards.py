"""Shards are balanced in every measure and keep equal texts together. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakeclean.llm.balanced_shards import balance, pack

SCHEMA = "doc_id long, text string, size string, shard string"


def made_up(copies: int) -> list[tuple]:
    """Many short texts, some long ones, and ``copies`` of one text."""
    rng = random.Random(8)
    texts = [" ".join("ab" * rng.randrange(1, 4) for _ in range(rng.choice((3, 5, 400)))) for _ in range(1500)]
    texts += ["one text again"] * copies + [None, "", "é" * 500, "ab abab " * 4000]
    return [(i, t, "clash", "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("copies", [40, 900])
def test_shards_are_balanced_and_slots_gapless(spark, copies):
    rows = made_up(copies)
    found = balance(spark.createDataFrame(rows, SCHEMA).repartition(4), 8).collect()
    texts = {i: t or "" for i, t, *_ in rows}
    assert sorted(r.doc_id for r in found) == sorted(texts)
    measured, slots, shards = defaultdict(lambda: np.zeros(3)), defaultdict(list), defaultdict(set)
    for r in found:
        content = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32, r.text_sha256) == (len(content) + 1, zlib.crc32(content), hashlib.sha256(content).hexdigest())
        measured[r.shard] += (r["size"], len(content.split()), 1)
        slots[r.shard].append(r.slot)
        shards[texts[r.doc_id]].add(r.shard)
    assert set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sums = np.array(list(measured.values()))
    assert (np.ptp(sums[:, 0]) <= 0.02 * sums[:, 0].mean()) and (np.ptp(sums, axis=0) <= 0.1 * sums.mean(axis=0)).all()
    # Only a text with more rows than a shard's part of all rows may be spread.
    most = len(rows) / 8
    assert all(len(s) == 1 for t, s in shards.items() if Counter(texts.values())[t] <= most)


def test_packing_sends_vectors_where_their_measure_is_missing():
    long_texts, many_rows = [[100.0, 1.0]] * 4, [[1.0, 100.0]] * 4
    shards = pack(np.array(long_texts + many_rows), 4)
    assert sorted(shards[:4]) == sorted(shards[4:]) == [0, 1, 2, 3]


def test_equal_rows_without_id_are_spread_and_empty_tables_work(spark):
    found = balance(spark.createDataFrame([(None, "same")] * 400, "doc_id long, text string"), 4)
    counts = Counter(r.shard for r in found.collect())
    assert set(counts) == set(range(4)) and max(counts.values()) - min(counts.values()) <= 4
    assert balance(spark.createDataFrame([], SCHEMA), 4).count() == 0

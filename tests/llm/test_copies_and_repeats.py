"""Exact copies, near copies and repeated passages against brute-force versions. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from lakeclean.llm.exact_dedup import exact_duplicates
from lakeclean.llm.simhash import near_duplicates
from lakeclean.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, content string, hash string"


def passage(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(["the", "of", "Run"]) if rng.random() < 0.3 else f"w{rng.randrange(500)}é" for _ in range(n)]


def corpus() -> list[tuple]:
    rng = random.Random(5)
    shared = passage(rng, 60)
    rows = [None, "", " ", "\t\n", "one", "one two", "a b a b " * 40, "same " * 90, "x" * 50_000]
    rows += [" ".join(passage(rng, 40) + shared[a:b] + passage(rng, 30)) for a, b in ((0, 60), (5, 45), (10, 44), (20, 60), (25, 60))]
    base = passage(rng, 300)
    for i in range(12):  # near copies with one changed word each, and exact copies with other white space
        rows += [" ".join(base[:i * 20] + [f"changed{i}"] + base[i * 20 + 1:]), "\n ".join(base)]
    return [(100 - i, t, "clash", "clash") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


def test_exact_copies_keep_the_smallest_id(documents):
    groups = defaultdict(list)
    for doc_id, text, *_ in corpus():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates(documents).collect()} == expected


def test_exact_copies_of_rows_without_id_and_repeated_rows(spark):
    df = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    rows = exact_duplicates(df).collect()
    assert len(rows) == 5
    assert sorted((r.keep_id is None, r.group_size) for r in rows if r.kept) == [(False, 3), (True, 2)]


def test_many_copies_without_id_are_one_group(spark):
    rows = spark.range(3000).selectExpr("cast(null as long) as doc_id", "'same' as text")
    found = exact_duplicates(rows).groupBy("keep_id", "group_size", "kept").count().collect()
    assert sorted(tuple(r) for r in found) == [(None, 3000, False, 2999), (None, 3000, True, 1)]


def test_passages_that_start_elsewhere_are_removed(documents):
    words = {i: WORD.findall(t or "") for i, t, *_ in corpus()}
    seen = Counter(tuple(w[j:j + 35]) for w in words.values() for j in range(len(w) - 34))
    for row in remove_repeats(documents).collect():
        own, gone = words[row.doc_id], set()
        for j in range(len(own) - 34):
            if seen[tuple(own[j:j + 35])] > 1:
                gone.update(range(j, j + 35))
        assert (row.n_words, row.n_removed) == (len(own), len(gone)), row.doc_id
        assert row.kept_text == " ".join(w for j, w in enumerate(own) if j not in gone)


def fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_are_linked_within_three_bits(documents):
    prints = {i: fingerprint(t) for i, t, *_ in corpus()}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and component[a] > component[b]:
                    component[a], changed = component[b], True
    rows = near_duplicates(documents).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (prints[i], component[i]) for i in prints}


@pytest.mark.parametrize("operator", [exact_duplicates, remove_repeats, near_duplicates])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0

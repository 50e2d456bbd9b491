"""Spelling groups against comparing every word with every other. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeclean.llm import spelling

SCHEMA = "doc_id long, text string, word string, n string"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def texts() -> list[str | None]:
    rng = random.Random(4)
    syllables = ["an", "Er", "ing", "é", "ñta", "th", "o", "ÿ"]
    words = ["".join(rng.choice(syllables) for _ in range(rng.randrange(2, 5))) for _ in range(300)]
    out = [" ".join(words[int(rng.paretovariate(0.5)) % 300] for _ in range(200)) for _ in range(40)]
    return [*out, None, "", "œuvre–eringœering 1ering2", "verylongword" * 3000 + " " + "verylongword" * 2999 + "verylongwor",
            "ering " * 900, "ring-ering_Ering"] * 3


def expected(rows: list[str | None]) -> dict[str, tuple]:
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in rows for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def test_groups_equal_those_of_comparing_all_words(spark):
    df = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts())], SCHEMA).repartition(3)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_groups(df).collect()}
    want = expected(texts())
    assert sum(v[0] is not None for v in want.values()) > 20
    assert found == want


@pytest.mark.parametrize("cell_words", [5, 100_000])
def test_small_cells_lose_no_pair(spark, cell_words):
    rng = random.Random(9)
    words = sorted({"".join(rng.choice("abcdé") for _ in range(rng.randrange(5, 7))) for _ in range(400)})
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = {r.word: (r.n_near, r.best.word) for r in spelling.near_words(vocabulary, cell_words, 128).collect()}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    assert found == {w: (len(v), max(v)) for w, v in near.items() if v}


def test_search_skips_no_word_within_reach():
    rng = np.random.default_rng(2)
    counts = spelling.letter_counts(rng.integers(ord("a"), ord("h"), (900, 7)).astype(np.uint8))
    pairs = {(int(a), int(b)) for one, other in spelling.search(counts, counts, 2) for a, b in zip(one, other, strict=True)}
    apart = np.bitwise_count(counts[:, None] ^ counts[None, :])
    assert pairs == {(int(a), int(b)) for a, b in zip(*np.nonzero(apart <= 2), strict=True)}


def test_empty_table_has_no_words(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], SCHEMA)).count() == 0

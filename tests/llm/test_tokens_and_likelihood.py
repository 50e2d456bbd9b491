"""BPE tokens against a second tokenizer library, and the language model against its formula."""

from __future__ import annotations

import base64
import math
import os
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from lakeclean.llm import byte_bpe, kneser_ney
from lakeclean.llm.shared_arrays import in_parts, merge_parts

TEXTS = ["The quick brown fox", "the fox  and\tthe dog.\n\n", "It's 12,345 o'clock!!  <|endoftext|>", "naïve café – 東京 😀 x y\x1c z",
         None, "", " ", "\r\n \n", "a" * 3000, "the quick dog and the fox " * 30, "IT'S \x85 ünïcode's ²½ ٣٤"]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_tokens_match_tiktoken_and_decode_to_the_text(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(spark, f"file://{path}")
    with open(path, "rb") as file:
        own = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=own, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(documents, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == expected.encode_ordinary(text), repr(text)
        assert bytes(row.decoded) == text.encode()


def test_likelihood_follows_the_smoothing_formula(documents):
    tokens = {i: [w.lower().encode() for w in (t or "").encode().decode().translate({0x1c: "\0", 0x85: "\1", 0xa0: "\2", 0x2003: "\3"}).split()] + [b"</s> "]
              for i, t in enumerate(TEXTS)}
    training = [tokens[i] for i in tokens if i % 3]
    model = kneser_ney.fit(documents.where("doc_id % 3 <> 0"))
    words, pairs = Counter(w for t in training for w in t), Counter(p for t in training for p in zip([b"<s> ", *t], t, strict=False))
    before, ends, begun = Counter(), Counter(), defaultdict(Counter)
    for (a, b), n in pairs.items():
        before[a] += n
        ends[b] += 1
        begun[a][min(n, 3)] += 1
    of = [Counter(x.values()) for x in (pairs, ends)]
    high, low = (kneser_ney.discounts([n[k] for k in (1, 2, 3, 4)]) for n in of)
    rest = sum(low[min(n, 3)] for n in ends.values()) / len(pairs)

    def chance(a: bytes, w: bytes) -> float:
        lower = max(ends[w] - low[min(ends[w], 3)], 0) / len(pairs) + rest / (len(words) + 1)
        if not before[a]:
            return lower
        n = pairs[a, w]
        return max(n - high[min(n, 3)], 0) / before[a] + sum(high[k] * x for k, x in begun[a].items()) / before[a] * lower

    assert sum(chance(b"the", w) for w in words) + chance(b"the", b"never seen ") == pytest.approx(1)
    for row in kneser_ney.score(documents, model).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(words[w] > 0 for w in own))
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (model.tokens + len(words) + 1)) for w in own))
        assert row.score == pytest.approx(sum(math.log10(chance(a, w)) for a, w in zip([b"<s> ", *own], own, strict=False)))


@pytest.mark.parametrize("order", [3, 4])
def test_longer_contexts_follow_the_smoothing_formula(spark, order):
    """Words after the same word, told apart by the words before it; made-up texts."""
    texts = ["red cats drink milk", "red cats drink milk now", "big dogs drink water", "big dogs drink water now", "red cats sleep", "dogs drink", "", "cats"] * 2 + ["milk now"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = kneser_ney.fit(documents, order=order)
    marked = [["<s>"] * (order - 1) + t.split() + ["</s>"] for t in texts]
    seen = {order: Counter(tuple(t[i - order + 1:i + 1]) for t in marked for i in range(order - 1, len(t)))}
    for n in range(order - 1, 0, -1):  # a shorter run counts once for each different word before it
        seen[n] = Counter(run[1:] for run in seen[n + 1])
    less = {n: kneser_ney.discounts([Counter(own.values())[k] for k in (1, 2, 3, 4)]) for n, own in seen.items()}

    def chance(run: tuple) -> float:
        n, own = len(run), seen[len(run)]
        after = {r: c for r, c in own.items() if r[:-1] == run[:-1]}
        lower = chance(run[1:]) if n > 1 else 1 / (len(own) + 1)
        if not after:
            return lower
        return (max(own[run] - less[n][min(own[run], 3)], 0) + sum(less[n][min(c, 3)] for c in after.values()) * lower) / sum(after.values())

    asked = [*texts, "red dogs drink milk", "cats unseen drink water"]
    for row in kneser_ney.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect():
        own = ["<s>"] * (order - 1) + asked[row.doc_id].split() + ["</s>"]
        assert row.score == pytest.approx(sum(math.log10(chance(tuple(own[i - order + 1:i + 1]))) for i in range(order - 1, len(own))), rel=1e-5)


def test_a_model_of_nothing_still_scores(documents):
    model = kneser_ney.fit(documents.where("false"))
    rows = kneser_ney.score(documents, model).collect()
    assert model.tokens == 0 and len(rows) == len(TEXTS) and all(r.n_known == 0 and r.score <= 0 for r in rows)


def test_counts_of_word_runs_are_exchanged_in_few_bytes():
    """Ids below 2**20 leave 24 bits of a key free; with 100,000 keys, about three bytes tell one from the next."""
    random, start = np.random.default_rng(1), (1 << 20) - 1
    ids = random.integers(0, start, 100_001)
    context, keys = kneser_ney._joined(ids, np.array([0, len(ids)]), start)
    assert all(map(np.array_equal, kneser_ney._parted(keys, start), (context, ids)))
    packed = list(in_parts(np.sort(keys), random.integers(1, 3, len(keys)).astype(np.uint64), np.zeros(len(keys), int)))
    assert sum(len(b.column(i)[0].as_py()) for b in packed for i in (1, 2)) < 4 * len(keys)


def test_counts_are_added_up_in_little_memory():
    random = np.random.default_rng(5)
    pieces = [np.unique(random.integers(0, 1 << 22, 100_000).astype(np.uint64)) for _ in range(20)]
    table = pa.Table.from_batches([row for keys in pieces for row in in_parts(keys, np.full(len(keys), 3, np.uint64), np.zeros(len(keys), int))])
    tracemalloc.start()
    try:
        part, keys, counts = merge_parts(table)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    every, seen = np.unique(np.concatenate(pieces), return_counts=True)
    assert part == 0 and np.array_equal(keys, every) and np.array_equal(counts, 3 * seen)
    assert peak < 45 * sum(map(len, pieces))  # a key and its count take 16 bytes

"""Stages of the corpus pipeline on small made-up documents, some without an id or with a repeated one."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "the house and garden with three windows stands near that river where people walk every morning".split()
ITEM = "a farmer has 12 cows and sells 5 of them to his neighbour who then owns 12 cows"


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(4)
    return [" ".join(rng.choice(WORDS) for _ in range(40)) for _ in range(4)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    a, b, c, d = texts
    rows = [(None, a), (None, b), (3, c), (3, c), (3, c), (None, c), (4, d), (None, d), (5, f"{a} {ITEM}"), (None, f"{b} {ITEM}")]
    return spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string").repartition(3)


def kept(df) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_documents_without_id_stay_in_the_corpus(spark, documents):
    assert kept(corpus_pipeline.known_language(spark, documents, "")) == kept(documents)


def test_unlabelled_documents_with_letters_stay(spark, texts):
    rows = [(1, texts[0]), (2, "Été 2024"), (3, "12 34 !!"), (4, None), (5, "")]
    unlabelled = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    assert kept(corpus_pipeline.known_language(spark, unlabelled, "")) == rows[:2]


def test_long_evenly_mixed_documents_go(spark, texts):
    german = "das haus und der garten mit drei fenstern steht nahe am fluss wo leute jeden morgen spazieren".split()
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(w) for _ in range(60)), lang) for i, (w, lang) in enumerate([(WORDS, "en"), (german, "de")] * 20)]
    mixed = " ".join(rng.choice(w) for _ in range(300) for w in (WORDS, german))
    documents = spark.createDataFrame([*rows, (90, mixed, None)], "doc_id long, text string, lang string")
    assert kept(corpus_pipeline.known_language(spark, documents, "")) == sorted([r[:2] for r in rows], key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.without_copies, corpus_pipeline.without_near_copies])
def test_one_row_of_each_group_of_copies_stays(spark, documents, texts, stage):
    a, b, c, d = texts
    found = stage(spark, documents.where(f"text not like '%{ITEM}'"), "")
    assert found.columns == documents.columns
    assert kept(found) == sorted([(None, a), (None, b), (3, c), (4, d)], key=str)


def test_documents_with_benchmark_items_go_with_or_without_id(spark, documents, tmp_dir):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    found = kept(corpus_pipeline.without_benchmarks(spark, documents, tmp_dir))
    assert found == [row for row in kept(documents) if ITEM not in row[1]]


def test_each_row_is_tokenised_once(spark, documents):
    rows = corpus_pipeline.as_tokens(spark, documents, "").collect()
    assert len(rows) == documents.count() and all(r.exact and r.n_tokens == len(r.ids) for r in rows)

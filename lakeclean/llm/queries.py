"""Queries that apply the training-text operators to whole tables with production settings.

Each takes a session and the folder holding the tables as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeclean.llm import (balanced_shards, byte_bpe, decontamination, exact_dedup, kneser_ney, language_id, ranked_search,
                           simhash, substring_dedup, toxicity)
from lakeclean.llm.samples import fold


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    """Rank file of the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = table(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language_id.fit(documents.where(~held_out))
    return (language_id.identify(documents, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    documents = table(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = toxicity.fit(documents, table(spark, root, "labels").where(~held_out))
    return (toxicity.score(documents, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "matched"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and its digest."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file())
    tokens = byte_bpe.decode(byte_bpe.encode(table(spark, root, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest document reachable over links."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a passage found elsewhere, and what is left."""
    found = substring_dedup.remove_repeats(table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item or a changed version of it, with the item."""
    return decontamination.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, under a model of the word triples in six sevenths of them."""
    documents = table(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    model = kneser_ney.fit(documents.where(~held_out), order=3)
    return (kneser_ney.score(documents, model)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                    F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item, to see what the corpus says about it."""
    found = ranked_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard among 16 of near equal size, and its place there."""
    found = balanced_shards.balance(table(spark, root, "documents"), 16)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "words")

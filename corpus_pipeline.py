"""Prepare a training corpus: each stage takes the documents that the one before has kept.

``run`` applies the stages to the table ``documents``; each stage's result is written as
Parquet in a shared folder and read again. A run that is given the folder of a failed one goes on after the last
stage that was finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeclean.llm import byte_bpe, decontamination, exact_dedup, language_id, simhash
from lakeclean.llm.queries import table, tokenizer_file
from lakeclean.operators.joins import broadcast_if_small
from lakeclean.session import work_path, written
from lakeclean.sources.changes import Folder

# Words of one language are usually 10 to 100 times likelier in it than in the next one; where it
# is less than e times on average, over a third of the text is in another language.
LEAST_LEAD = 1.0


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents, as read from files, with ``_row``: the id, for order, and a place that no two rows share.

    Rows without an id come last. Documents that do not come from files are written first.
    """
    if not docs.inputFiles():
        docs = written(docs, "documents")
    return docs.withColumn("_row", F.struct(
        F.col("doc_id").isNull().alias("without_id"), "doc_id",
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")))


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The numbered documents whose ``_row`` is not among the ``doc_id`` found.

    Those are written first. While they are few enough to be sent to all tasks, which is checked, the
    texts stay where they are; otherwise both sides are shuffled.
    """
    rows = written(found.select(F.col("doc_id.file").alias("_file"), F.col("doc_id.at").alias("_at")).distinct(), "rows-to-drop")
    same = (F.col("_row.file") == F.col("_file")) & (F.col("_row.at") == F.col("_at"))
    return docs.join(broadcast_if_small(rows), same, "left_anti").drop("_row")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no text, no letters, or evenly mixed.

    Languages are learned from the labelled documents. Without any, all that have letters stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    docs = _numbered(docs)
    found = language_id.identify(docs, model, doc_id="_row")
    return _without(docs, found.where((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("lead") < LEAST_LEAD)))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    docs = _numbered(docs)
    return _without(docs, exact_dedup.exact_duplicates(docs, doc_id="_row").where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    docs = _numbered(docs)
    return _without(docs, simhash.near_duplicates(docs, doc_id="_row").where("doc_id <> component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, changed or not."""
    docs = _numbered(docs)
    return _without(docs, decontamination.find_contamination(docs, table(spark, sf_dir, "benchmark"), doc_id="_row"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file())
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    rows = docs.select(F.struct("doc_id", digest.alias("digest")).alias("row"), "text")  # the digest travels with the id
    # Written in between, so that no task needs the memory of two Python workers.
    tokens = byte_bpe.decode(written(byte_bpe.encode(rows, ranks, doc_id="row"), "token-ids"), ranks)
    return tokens.select("doc_id.doc_id", "ids", F.size("ids").alias("n_tokens"),
                         (F.sha2("decoded", 256) == F.col("doc_id.digest")).alias("exact"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder.

    ``folder`` takes the stages' results, by default in a new one under the checkpoint folder. Finished stages found there are
    not run again.
    """
    store = Folder(spark, folder or work_path(spark, "corpus"))
    docs = table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        place = f"{number}-{name.replace(' ', '-')}"
        if not store.exists(f"{place}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(f"{store.path}/{place}")
        docs = spark.read.parquet(f"{store.path}/{place}")
    return docs

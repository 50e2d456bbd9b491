"""Language identification from known words, with shorter and shorter letter groups for unseen ones.

A word seen in training is scored by its frequency in each language. An unseen word is
scored by its longest letter groups that were seen: groups of four letters first, then
three, two and one. A text gets the language with the highest sum over its words.

The classifier is fitted on a bounded sample: ``sample_documents`` texts per language, of
which the ``vocabulary`` most frequent words and letter groups are kept. Its size therefore
does not depend on the corpus, and it is broadcast to the workers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeclean.llm.samples import stratified

UNKNOWN = "und"
LONGEST_GROUP = 4
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters."""
    return _WORD.findall(text.lower()) if text else []


def letter_groups(word: str, n: int) -> list[str]:
    """Groups of n letters of a word, whose ends are marked by a space."""
    marked = f" {word} " if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language. ``words`` and ``groups`` map to rows of ``scores``."""

    languages: list[str]
    words: dict[str, int]
    groups: dict[str, int]
    scores: np.ndarray

    def word_score(self, word: str) -> np.ndarray:
        """Log evidence of one word for each language."""
        row = self.words.get(word)
        if row is not None:
            return self.scores[row]
        for n in range(LONGEST_GROUP, 0, -1):
            rows = [r for g in letter_groups(word, n) if (r := self.groups.get(g)) is not None]
            if rows:
                return self.scores[rows].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


def _count_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
            counts.setdefault(language, Counter()).update(words_of(text))
        for language, words in counts.items():
            groups: Counter = Counter()
            for word in words:
                for n in range(1, LONGEST_GROUP + 1):
                    groups.update(letter_groups(word, n))
            items = [*words.items(), *groups.items()]
            yield pa.record_batch({
                "lang": pa.array([language] * len(items), pa.string()),
                "is_word": pa.array([True] * len(words) + [False] * len(groups)),
                "item": pa.array([i for i, _ in items], pa.string()),
                "n": pa.array([n for _, n in items], pa.int64()),
            })


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
        sample_documents: int = 3000, vocabulary: int = 60_000) -> LanguageModel:
    """Fit the model on labelled texts; rows without text or language are ignored."""
    rows = labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = stratified(rows.where(F.col("text").isNotNull()), "lang", "doc_id", sample_documents)
    counts = (sample.select("text", "lang")
              .mapInArrow(_count_items, "lang string, is_word boolean, item string, n long")
              .groupBy("is_word", "item", "lang").agg(F.sum("n").alias("n"))
              .groupBy("is_word", "item").agg(F.sum("n").alias("total"),
                                              F.collect_list(F.struct("lang", "n")).alias("by_lang"))
              .where(F.col("total") > 1))
    kept = [r for is_word in (True, False)
            for r in counts.where(F.col("is_word") == is_word).orderBy(F.desc("total"), "item")
            .limit(vocabulary).collect()]
    languages = sorted({x["lang"] for r in kept for x in r["by_lang"]})
    place = {language: i for i, language in enumerate(languages)}
    n = np.zeros((len(kept), len(languages)))
    for i, row in enumerate(kept):
        for x in row["by_lang"]:
            n[i, place[x["lang"]]] = x["n"]
    kinds = np.array([0 if r["is_word"] else len(r["item"]) for r in kept], int)
    scores = np.zeros_like(n)
    for kind in np.unique(kinds):
        own = n[kinds == kind]
        scores[kinds == kind] = np.log((own + 0.1) / (own.sum(axis=0) + 0.1 * len(own)))
    scores -= scores.mean(axis=1, keepdims=True) if languages else 0
    limit = log(1000)
    return LanguageModel(languages,
                         {r["item"]: i for i, r in enumerate(kept) if r["is_word"]},
                         {r["item"]: i for i, r in enumerate(kept) if not r["is_word"]},
                         np.clip(scores, -limit, limit).astype(np.float32))


class _Scorer:
    """Scores texts, remembering the evidence of up to ``room`` unseen words."""

    def __init__(self, model: LanguageModel, room: int = 200_000):
        self.model, self.room = model, room
        self.rows = np.vstack([model.scores, np.zeros((room, len(model.languages)), np.float32)])
        self.forget()

    def forget(self) -> None:
        self.index, self.used = dict(self.model.words), len(self.model.scores)

    def row(self, word: str) -> int:
        row = self.index.get(word)
        if row is None:
            row = self.index[word] = self.used
            self.rows[row] = self.model.word_score(word)
            self.used += 1
        return row

    def best(self, text: str | None) -> tuple[str, float, float]:
        """Language, its share of the evidence, and its lead per word over the next language."""
        words = words_of(text)
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0, 0.0
        total = np.zeros(len(self.model.languages))
        for at in range(0, len(words), self.room // 2):
            part = words[at:at + self.room // 2]
            if self.used + len(part) > len(self.rows):
                self.forget()
            known = self.index.get
            rows = [known(w) for w in part]
            if None in rows:
                rows = [self.row(w) if r is None else r for w, r in zip(part, rows, strict=True)]
            total += self.rows[rows].sum(axis=0, dtype=np.float64)
        chance = np.exp(total - total.max())
        top = int(chance.argmax())
        lead = (total[top] - np.delete(total, top).max(initial=-np.inf)) / len(words)
        return self.model.languages[top], float(chance[top] / chance.sum()), float(lead)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``lead``.

    ``score`` weighs the evidence of the whole text, so it nears 1 for any longer text. ``lead``
    is the mean log evidence per word by which the language is ahead of the next one: near 0
    for evenly mixed texts of any length, infinite if only one language was learned.
    A text that is NULL or has no letter gets ``und``, score 0 and lead 0, as does every text when
    nothing was learned. Equal scores go to the language first in the alphabet. Other
    columns of the input are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            found = [scorer.best(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.float64())],
                                  names=["doc_id", "lang_pred", "score", "lead"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {id_type}, lang_pred string, score double, lead double")

"""Toxicity scores of texts whose words may be disguised.

Writers hide insults behind look-alike symbols, repeated letters and spaces. Every suspect
token is treated as the output of a noisy channel: each symbol may stand for several
letters, or for none, a run of one letter for one or two of them, and a gap between spaced letters
for nothing or for the end of a word. Suspect are tokens with
symbols or doubled letters, unless they are common words of the corpus. These choices form a
lattice; the Viterbi algorithm finds the path through it that is likeliest under a letter
trigram model counted over all texts. A linear classifier then scores the restored words.

The letter model has a fixed size, and there are at most ``1 / COMMON_SHARE`` common words. The classifier is fitted on a bounded sample,
``sample_documents`` texts per label, and keeps at most ``max_features`` features.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeclean.llm.samples import stratified
from lakeclean.llm.words import LOWER_ASCII, text_bytes
from lakeclean.session import written

# Letters that a symbol may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
              "а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c", "ѕ": "s", "у": "y", "х": "x"}  # Cyrillic
DROP_COST, SINGLE_COST = 4.0, 2.0
_SIZE = 27
_PLACE = np.zeros(256, np.uint8)
_PLACE[ord("a"):ord("z") + 1] = np.arange(1, _SIZE)
_SPACED = re.compile(r"(?<!\w)[a-z0-9@$!|](?:[ ._*-]{1,3}[a-z0-9@$!|]){2,}(?!\w)")
_GAP = re.compile(r"[ ._*-]+")
_DOUBLED, _REPEATED = re.compile(r"([a-z])\1"), re.compile(r"([a-z])\1\1")
# Marks around words. At the end, "!" and "$" may also stand for letters.
_CLOSING, _OPENING = ".,;:?\"')]}>#%&*~_-", "\"'[{<#%&*~_-."
COMMON_SHARE, COMMON_LEAST = 1e-5, 20
_HELD_WORDS = 500_000


def letter_model(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of each letter after two others, from the texts of all rows.

    Index 0 stands for a word's edge, 1 to 26 for the letters a to z. Two edges stand between any two
    words, and between texts, so a word's first letter always follows two.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SIZE ** 3, np.int64)
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            places = np.insert(_PLACE[LOWER_ASCII[data]], bounds, 0)
            places = places[np.append(True, (places[1:] > 0) | (places[:-1] > 0))]
            places = np.repeat(places, np.where(places > 0, 1, 2).astype(np.uint8))
            for at in range(0, len(places), 1 << 20):
                x = places[at:at + (1 << 20) + 2].astype(np.int64)
                if len(x) > 2:
                    total += np.bincount((x[:-2] * _SIZE + x[1:-1]) * _SIZE + x[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch({"place": pa.array(seen), "n": pa.array(total[seen])})

    counts = np.full(_SIZE ** 3, 0.05)
    for row in (documents.select(F.col(text)).mapInArrow(count, "place long, n long")
                .groupBy("place").agg(F.sum("n").alias("n")).collect()):
        counts[row["place"]] += row["n"]
    counts = counts.reshape(_SIZE, _SIZE, _SIZE)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def common_words(documents: DataFrame, text: str = "text") -> frozenset[str]:
    """Words of plain letters that make up at least ``COMMON_SHARE`` of all words of all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            plain = Counter({None: held.total()})  # NULL stands for all words
            for token, n in held.items():
                if (word := token.rstrip(_CLOSING + "!").lstrip(_OPENING)).isalpha():
                    plain[word] += n
            return pa.record_batch({"word": pa.array(plain.keys(), pa.string()), "n": pa.array(plain.values(), pa.int64())})

        held: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                held.update((value.as_py() or "").lower().split())
                if len(held) > _HELD_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    counts = written(documents.select(F.col(text)).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
                     .where(F.col("word").isNull() | (F.col("n") >= COMMON_LEAST)), "word-counts")
    total = counts.where("word is null").agg(F.sum("n")).first()[0] or 0
    return frozenset(r["word"] for r in counts.where(F.col("word").isNotNull() & (F.col("n") >= COMMON_SHARE * total)).collect())


def lattice(token: str, doubled: bool = False) -> list[list[tuple[str, float]]]:
    """What each part of a token may stand for, with the cost of each choice.

    ``doubled``: two equal symbols in a row stand for two letters only. A space may stand for nothing, or for
    the end of a word, which is a space, too.
    """
    parts: list[list[tuple[str, float]]] = []
    plain = unicodedata.normalize("NFD", token.lower())
    for run in re.finditer(r"(.)\1*", plain, re.DOTALL):
        symbol, n = run[1], len(run[0])
        if symbol == " ":
            parts.append([("", 0.0), (" ", 0.0)])
            continue
        letters = symbol if "a" <= symbol <= "z" else LOOK_ALIKES.get(symbol, "")
        if letters == symbol:
            choices = [(symbol, 0.0 if n != 2 else SINGLE_COST)] + ([(symbol * 2, 0.0)] if n > 1 else [])
        else:
            choices = [("", DROP_COST if letters else 0.0)]
            choices += [(x * k, 0.0) for x in letters for k in range(1, min(n, 2) + 1)]
        if doubled and n == 2 and letters:
            choices = [(x * 2, 0.0) for x in letters]
        parts.append(choices)
    return parts


def decode(token: str, model: np.ndarray, doubled: bool = False) -> str:
    """The likeliest word behind a token: Viterbi over its lattice, two letters of memory."""
    best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for choices in lattice(token, doubled):
        step: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, word) in best.items():
            for letters, cost in choices:
                x, y, total = a, b, score - cost
                for letter in letters:
                    z = 0 if letter == " " else ord(letter) - 96
                    total += model[x, y, z]
                    x, y = (y, z) if z else (0, 0)
                if (x, y) not in step or total > step[x, y][0]:
                    step[x, y] = total, word + letters
        best = step
    return max((score + model[a, b, 0], word) for (a, b), (score, word) in best.items())[1]


def _mixed(word: str) -> bool:
    """Whether a word mixes Latin letters with others that look like them."""
    return not word.isascii() and any(c in LOOK_ALIKES for c in word) and any("a" <= c <= "z" for c in word)


def tokens_of(text: str) -> set[str]:
    """Distinct tokens of a lower-case text. Letters written apart are one more token, with a space in each gap."""
    return {*text.split(), *(_GAP.sub(" ", run[0]) for run in _SPACED.finditer(text))}


@dataclass
class Restorer:
    """Restores the words of texts, remembering up to ``room`` decoded tokens."""

    model: np.ndarray
    common: frozenset[str] = frozenset()
    room: int = 100_000
    known: dict[str, frozenset[str]] = field(default_factory=dict)

    def readings(self, token: str) -> frozenset[str]:
        """The words that a token may stand for; itself without marks if nothing is suspect."""
        found = self.known.get(token)
        if found is None:
            if len(self.known) >= self.room:
                self.known.clear()
            found = self.known[token] = frozenset(self._read(token))
        return found

    def _read(self, token: str) -> set[str]:
        if " " in token:  # letters with gaps: as one word, and as several
            return {*self._read(token.replace(" ", "")), *decode(token, self.model).split()}
        whole = token.rstrip(_CLOSING).lstrip(_OPENING)
        plain = whole.rstrip(_CLOSING + "!")
        if plain.isalpha() and (plain in self.common or plain == whole and not _DOUBLED.search(plain) and not _mixed(plain)):
            return {plain}
        if not any("a" <= c <= "z" for c in whole) and (not any(c in LOOK_ALIKES for c in whole) or any(c.isdigit() for c in whole)):
            return set()  # numbers and mere marks
        found = {decode(whole, self.model), decode(whole, self.model, doubled=True)}
        # What is left without marks at the end, as they may be only that.
        for core in {plain, whole.rstrip(_CLOSING + "!$")} - {whole}:
            if core.isalpha() and not _REPEATED.search(core):
                found.add(core)
            elif any("a" <= c <= "z" for c in core):
                found |= {decode(core, self.model), decode(core, self.model, doubled=True)}
        return found

    def words(self, text: str | None) -> set[str]:
        """Distinct restored words of a whole text, lower-case."""
        if not text:
            return set()
        return set().union(*map(self.readings, tokens_of(text.lower()))) - {""}


def features(words: set[str]) -> set[str]:
    """Restored words and the beginnings of longer ones, which inflected forms share."""
    return words | {w[:n] + "-" for w in words for n in (4, 5) if len(w) > n}


def _letters_only(word: str) -> str:
    """The letters a to z of a word without marks and accents, each run of one letter as one."""
    return re.sub(r"(.)\1+", r"\1", re.sub("[^a-z]", "", unicodedata.normalize("NFD", word)))


class Finder:
    """Finds the telling features of texts, remembering up to ``room`` tokens without any.

    Restoring changes how often a letter is repeated, and symbols, but no other letters. So a token
    is only decoded if its letters up to the first symbol begin like a telling feature, or if they are spaced.
    """

    def __init__(self, restorer: Restorer, weights: dict[str, float], room: int = 300_000):
        self.restorer, self.weights, self.room = restorer, weights, room
        self.starts = {_letters_only(f) for f in weights}
        self.lengths = sorted({len(s) for s in self.starts})
        self.begun = {s[:n] for s in self.starts for n in range(len(s) + 1)}
        # First parts of telling words, which may have been written as two.
        self.parts = {f[:n] for f in weights if not f.endswith("-") for n in range(2, len(f) - 1)}
        self.clean: set[str] = set()
        self.known: dict[str, set[str]] = {}

    def _telling(self, token: str) -> set[str]:
        at = next((i for i, c in enumerate(token) if c in LOOK_ALIKES), None)
        start = _letters_only(token[:at])
        if " " in token or any(start[:n] in self.starts for n in self.lengths) or at is not None and start in self.begun:
            return features(set(self.restorer.readings(token)) - {""}) & self.weights.keys()
        return set()

    def __call__(self, text: str | None) -> set[str]:
        found: set[str] = set()
        if not text or not self.weights:
            return found
        text = text.lower()
        tokens = tokens_of(text)
        for token in tokens - self.clean:
            own = self.known.get(token)
            if own is None:
                if len(self.clean) + len(self.known) >= self.room:
                    self.clean.clear()
                    self.known.clear()
                own = self._telling(token)
                if own:
                    self.known[token] = own
                else:
                    self.clean.add(token)
                    continue
            found |= own
        if not self.parts.isdisjoint(tokens):
            words, common = text.split(), self.restorer.common
            joined = {a + b for a, b in zip(words, words[1:], strict=False)
                      if a in self.parts and a + b in self.weights and not (a in common and b in common)}
            found |= features(joined) & self.weights.keys()
        return found


@dataclass
class ToxicityModel:
    letters: np.ndarray
    weights: dict[str, float]
    slope: float
    offset: float
    common: frozenset[str] = frozenset()

    def evidence(self, found: set[str]) -> float:
        return sum(self.weights[f] for f in found if f in self.weights)

    def score(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30))))


def _calibrate(evidence: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset of a logistic curve, both labels weighted to their share of all labels."""
    if not 0 < toxic.mean() < 1:
        return 0.0, 20.0 if toxic.all() else -20.0
    weight = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    x, at = np.column_stack([evidence, np.ones(len(evidence))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 0.01 * at
        at = at + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([0.01, 0.01]), slope)
    return float(at[0]), float(at[1])


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", toxic: str = "toxic",
        sample_documents: int = 3000, max_features: int = 5000) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id`` and ``toxic`` 0 or 1); rows with NULLs teach nothing.

    Without any labelled text, no text is toxic. Only the named columns are read.

    The letter model and the common words cover all of ``documents``, labelled or not.
    """
    letters, common = letter_model(documents, text), common_words(documents, text)
    known = labels.select(F.col(doc_id).alias("_id"), F.col(toxic).cast("int").alias("toxic"))
    known = known.where(F.col("_id").isNotNull() & F.col("toxic").isin(0, 1))
    share = known.agg(F.avg("toxic")).first()[0]
    if share is None:
        return ToxicityModel(letters, {}, 0.0, -20.0, common)
    texts = documents.select(F.col(doc_id).alias("_doc"), F.col(text).alias("text"))
    sample = (texts.join(F.broadcast(stratified(known, "toxic", "_id", sample_documents)), F.col("_doc") == F.col("_id"))
              .select("text", "toxic").dropDuplicates())

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters, common)
        for batch in batches:
            found = [sorted(features(restorer.words(t.as_py()))) for t in batch.column(0)]
            yield pa.record_batch({"toxic": batch.column(1), "found": pa.array(found, pa.list_(pa.string()))})

    rows = sample.mapInArrow(list_features, "toxic int, found array<string>").persist()
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = max(n.get(1, 0), 1), max(n.get(0, 0), 1)
    a, b = (F.col("a") + 0.5) / (bad + 1), (F.col("b") + 0.5) / (good + 1)
    # How surprising the split of a feature over both labels is, if it said nothing.
    share_all = (F.col("a") + F.col("b") + 1) / (bad + good + 2)
    surprise = 2 * (F.col("a") * F.log(a / share_all) + F.col("b") * F.log(b / share_all))
    chosen = (rows.select(F.explode("found").alias("feature"), "toxic")
              .groupBy("feature").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
              .where((F.col("a") >= 3) & (a > 3 * b)).withColumn("surprise", surprise).where("surprise > 25")
              .orderBy(F.desc("surprise"), "feature").limit(max_features)
              .select("feature", F.log(a / b).alias("weight")))
    weights = {r["feature"]: r["weight"] for r in chosen.collect()}
    model = ToxicityModel(letters, weights, 1.0, 0.0, common)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"toxic": batch.column(0), "evidence": pa.array(
                [float(model.evidence(set(f.as_py()))) for f in batch.column(1)], pa.float64())})

    seen = rows.mapInArrow(weigh, "toxic int, evidence double").toPandas()
    rows.unpersist()
    if not len(seen):
        model.offset = -20.0
    else:
        model.slope, model.offset = _calibrate(seen.evidence.to_numpy(), seen.toxic.to_numpy() == 1, float(share))
    return model


def score(documents: DataFrame, model: ToxicityModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: ``doc_id``, ``score`` from 0 to 1 and ``matched``, the telling features.

    NULL and empty texts get the score of a text without any telling word. Only the two named
    columns are read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        telling = Finder(Restorer(own.letters, own.common), own.weights)
        for batch in batches:
            found = [telling(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([own.score(own.evidence(f)) for f in found], pa.float64()),
                                   pa.array([sorted(f) for f in found], pa.list_(pa.string()))],
                                  names=["doc_id", "score", "matched"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, score double, matched array<string>")

"""Byte-level BPE tokens from a rank vocabulary, computed by SentencePiece.

A rank file lists byte strings and their merge ranks. It is turned into a SentencePiece BPE
model without training: each byte becomes one printable character, each vocabulary entry a
piece whose score is its negative rank, and normalisation leaves the text as it is.
SentencePiece then merges the same pairs in the same order as the ranks ask for. Texts are
first cut by the vocabulary's split pattern, and no merge crosses a cut.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = "\n"
# One printable character for each byte, as a table for str.translate on Latin-1 text.
_PRINTABLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
BYTE_LETTERS = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Byte strings of a rank file, whose lines hold a Base64 string and its rank, in rank order."""
    rows = spark.read.text(path).where(F.length(F.trim("value")) > 0).collect()
    ranks = sorted((int(rank), base64.b64decode(piece)) for piece, rank in (r[0].split() for r in rows))
    if [rank for rank, _ in ranks] != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [piece for _, piece in ranks]


def letters(piece: bytes) -> str:
    return piece.decode("latin-1").translate(BYTE_LETTERS)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""
    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(ranks: list[bytes]) -> bytes:
    """The serialised model. Piece 0 is the mandatory unknown piece, piece r + 1 has rank r."""
    pieces = [_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)]
    pieces += [_field(1, letters(piece).encode()) + _field(2, -float(rank)) + _field(3, 1)
               for rank, piece in enumerate(ranks)]
    trainer = _field(3, 2)  # model type BPE
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class Encoder:
    """Encodes texts, remembering the ids of up to ``room`` pre-tokens."""

    def __init__(self, ranks: list[bytes], pattern: str = SPLIT_PATTERN, room: int = 300_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        # A pre-token that is itself in the vocabulary is one token, whatever the merges give.
        self.whole = {piece: np.int32(rank).tobytes() for rank, piece in enumerate(ranks)}
        self.find, self.room = regex.compile(pattern).findall, room
        self.known: dict[str, bytes] = {}

    def learn(self, tokens: set[str]) -> None:
        new = []
        for token in tokens:
            raw = token.encode()
            if (ids := self.whole.get(raw)) is not None:
                self.known[token] = ids
            else:
                new.append((token, letters(raw)))
        if not new:
            return
        # One call for all: the cut is no piece, so it comes back as the unknown piece.
        ids = np.array(self.model.encode(_CUT.join(mapped for _, mapped in new)), np.int32)
        raw, start = (ids - 1).astype(np.int32).tobytes(), 0
        for (token, _), end in zip(new, [*np.flatnonzero(ids == 0).tolist(), len(ids)], strict=True):
            self.known[token] = raw[4 * start:4 * end]
            start = end + 1

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as consecutive 32-bit integers; none for NULL and empty texts."""
        tokens, out = self.find(text or ""), []
        for at in range(0, len(tokens), self.room):
            part = tokens[at:at + self.room]
            if unseen := {token for token in {*part} if token not in self.known}:
                if len(self.known) + len(unseen) > self.room:
                    self.known.clear()
                    unseen = {*part}
                self.learn(unseen)
            out.append(b"".join(map(self.known.__getitem__, part)))
        return b"".join(out)


def encode(documents: DataFrame, ranks: list[bytes], text: str = "text", doc_id: str = "doc_id",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row per input row: ``doc_id`` and ``ids`` (array of int, empty for NULL and empty texts).

    Strings that look like special tokens are ordinary text. Only the two named columns are read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [encoder.encode(t.as_py()) for t in part.column(1)]
                bounds = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
                ids = pa.array(np.frombuffer(b"".join(found), np.int32))
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(bounds), ids)],
                                      names=["doc_id", "ids"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(tokens: DataFrame, ranks: list[bytes]) -> DataFrame:
    """Add ``decoded`` (binary) to ``doc_id`` and ``ids``: the bytes that the ids stand for.

    The inverse mapping of ids to byte strings; NULL ids decode to no bytes.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(piece, ids.values.tolist())) if ids.is_valid else b"" for ids in batch.column(1)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    rows = tokens.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")

"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

Words are runs of bytes other than space and the control characters 0x09 to 0x0D. Those
bytes never occur inside a multi-byte UTF-8 character, so words can be found, hashed and
compared without decoding. A record batch is walked in blocks of whole texts, so memory
depends on the block size and the longest single text only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32
# Every ASCII character but letters and digits stands between terms.
BETWEEN_TERMS = np.ones(256, bool)
for _low, _high in (b"09", b"AZ", b"az"):
    BETWEEN_TERMS[_low:_high + 1] = False
BETWEEN_TERMS[0x80:] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 1 << 16), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for many slices in one pass.

    Equal slices get equal hashes wherever they lie: the prefix sums of a polynomial in the
    hash base are subtracted and shifted back to the slice's own start.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power("up", len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", len(values) + 1)[starts]
               + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of consecutive texts. ``first`` has one entry more than there are texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        return slice_hashes(self.data, self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the bounds of each text; NULL counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return (data[bounds[0]:bounds[-1]], bounds - bounds[0]) if len(column) else (data[:0], np.zeros(1, np.int64))


def split(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = _SPACE) -> Words:
    """Find the words of consecutive texts; ``gaps`` marks the byte values between words."""
    word = np.concatenate(([False], ~gaps[data], [False]))
    opens, closes = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    opens[inner] |= word[1:-1][inner]
    closes[inner - 1] |= word[1:-1][inner - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def blocks(batch: pa.RecordBatch, text: str, size: int = BLOCK_BYTES, lower: bool = False, gaps: np.ndarray = _SPACE,
           prepare: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Slices of a batch with about ``size`` bytes of text each (one text at least).

    ``prepare`` may replace bytes before words are looked for.
    """
    data, bounds = text_bytes(batch.column(batch.schema.get_field_index(text)))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        part = data[bounds[at]:bounds[to]]
        part = part if prepare is None else prepare(part)
        yield batch.slice(at, to - at), split(LOWER_ASCII[part] if lower else part, bounds[at:to + 1] - bounds[at], gaps)
        at = to


def runs(words: Words, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where n words in a row lie within one text, and the hash of their ``values``."""
    last = np.repeat(words.first[1:], words.counts)
    at = np.flatnonzero(np.arange(len(last)) + n <= last)
    return at, slice_hashes(values, at, at + n)


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the words' values for each text, 0 for a text without words."""
    sums = np.concatenate((np.zeros(1), np.cumsum(values, dtype=np.float64)))
    return sums[first[1:]] - sums[first[:-1]]


def as_strings(words: Words, gaps: np.ndarray = _SPACE) -> pa.Array:
    """All words as one Arrow text column. ``gaps``: the byte values that they were split at."""
    offsets = np.append(0, np.cumsum(words.ends - words.starts))
    return pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(offsets), pa.py_buffer(words.data[~gaps[words.data]]))

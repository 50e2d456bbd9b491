"""Sorted hash arrays in a shared folder, written by tasks and memory-mapped by workers.

A table of counts is cut into parts by the upper bits of its 64-bit keys. Each part is one
sorted array of keys and one of values, so that the parts in a row are one sorted table.
"""

from __future__ import annotations

import io
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs

PACKED = "part int, keys binary, counts binary"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; Spark also writes local ones as ``file:/path``."""
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array under a final name in one step, so a repeated or lost task does no harm."""
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    header = io.BytesIO()
    np.lib.format.write_array_header_1_0(header, np.lib.format.header_data_from_array_1_0(array))
    with system.open_output_stream(part := f"{path}/.{name}-{uuid.uuid4().hex}") as out:
        out.write(header.getvalue())
        out.write(memoryview(np.ascontiguousarray(array)).cast("B") if len(array) else b"")
    system.move(part, f"{path}/{name}.npy")


def load(folder: str, name: str) -> np.ndarray:
    """Memory-map an array. From a store that is no mounted folder it is first copied to an
    unnamed local file, which vanishes with the worker."""
    system, path = _open(folder)
    if isinstance(system, fs.LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r")
    local = tempfile.TemporaryFile()
    with system.open_input_stream(f"{path}/{name}.npy") as source:
        while chunk := source.read(1 << 24):
            local.write(chunk)
    local.seek(0)
    np.lib.format.read_magic(local)
    shape, _, dtype = np.lib.format.read_array_header_1_0(local)
    return np.memmap(local, dtype, "r", local.tell(), shape) if shape[0] else np.zeros(0, dtype)


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part of each key: equal ranges of the upper 32 bits."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts (one row of counts per key)."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first, axis=0, dtype=counts.dtype)


def merge(pieces: list[tuple[np.ndarray, np.ndarray]], size: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Add up sorted counts, one range of keys after the other.

    About ``size`` keys are added up at a time, so that little memory is needed beyond the pieces themselves.
    """
    step = max(1, size // max(1, len(pieces)))
    cuts = np.sort(np.concatenate([keys[step::step] for keys, _ in pieces]))[::len(pieces)] if pieces else np.zeros(0)
    places = [[0, *np.searchsorted(keys, cuts).tolist(), len(keys)] for keys, _ in pieces]
    for i in range(len(cuts) + 1 if pieces else 0):
        own = [(keys[at[i]:at[i + 1]], counts[at[i]:at[i + 1]]) for (keys, counts), at in zip(pieces, places, strict=True)]
        yield add_up(*map(np.concatenate, zip(*own, strict=True)))


def narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in the smallest unsigned type that holds them."""
    return counts.astype(np.min_scalar_type(counts.max())) if len(counts) else counts


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Bytes of an array, compressed. Of ``ascending`` values only the steps are kept."""
    values = np.diff(values, prepend=values.dtype.type(0)) if ascending else values
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, dtype: type, ascending: bool = False) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * int.from_bytes(data[:8], "little"), "zstd"), np.uint8).reshape(size, -1)
    values = np.ascontiguousarray(planes.T).view(dtype).ravel()
    return np.cumsum(values, dtype=dtype) if ascending else values


def in_parts(keys: np.ndarray, counts: np.ndarray, parts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sorted counts as one packed row for each part."""
    cuts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(keys) else np.zeros(0, int)
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(keys)], strict=False):
        yield pa.record_batch({"part": pa.array([int(parts[a])], pa.int32()), "keys": pa.array([pack(keys[a:b], ascending=True)], pa.binary()),
                               "counts": pa.array([pack(counts[a:b].T.ravel())], pa.binary())})


def merge_parts(table: pa.Table, columns: int = 1) -> tuple[int, np.ndarray, np.ndarray]:
    """Add up the packed counts of one part."""
    held = [(unpack(keys.as_py(), np.uint64, ascending=True), unpack(counts.as_py(), np.uint64).reshape(columns, -1).T)
            for keys, counts in zip(table["keys"], table["counts"], strict=True)]
    held = list(merge(held))
    keys, counts = map(np.concatenate, zip(*held, strict=True))
    return table["part"][0].as_py(), keys, counts if columns > 1 else counts[:, 0]


class SortedTable:
    """A table of sorted parts, opened part by part when first needed."""

    def __init__(self, folder: str, name: str, sizes: list[int]):
        self.folder, self.name, self.sizes = folder, name, sizes
        self.offsets = np.cumsum([0, *sizes])
        self.open: dict[str, np.ndarray] = {}

    def array(self, kind: str, part: int) -> np.ndarray:
        name = f"{self.name}-{kind}-{part:05d}"
        if name not in self.open:
            self.open[name] = load(self.folder, name)
        return self.open[name]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each of the sorted keys in the whole table, -1 for those it lacks."""
        found = np.full(len(keys), -1, np.int64)
        parts = part_of(keys, len(self.sizes))
        for part in np.flatnonzero(np.bincount(parts, minlength=len(self.sizes))).tolist():
            if self.sizes[part]:
                own = slice(*np.searchsorted(parts, [part, part + 1]))
                stored = self.array("keys", part)
                at = np.minimum(np.searchsorted(stored, keys[own]), len(stored) - 1)
                found[own] = np.where(stored[at] == keys[own], at + self.offsets[part], -1)
        return found

    def take(self, kind: str, places: np.ndarray) -> np.ndarray:
        """Values of one kind at sorted places of the whole table."""
        parts = np.searchsorted(self.offsets, places, "right") - 1
        out = [self.array(kind, part)[places[slice(*np.searchsorted(parts, [part, part + 1]))] - self.offsets[part]]
               for part in np.flatnonzero(np.bincount(parts)).tolist()]
        return np.concatenate(out) if out else np.zeros(0)

"""Vectorised word and shingle hashing over Arrow text columns.

A task sees its documents as Arrow batches.  The functions here cut a batch
into slices of about a megabyte of text and find and hash all words of a
slice with NumPy, so no per-word Python runs and memory stays bounded by the
slice (or by the longest single text).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricescope.session import ship_package

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[_SPACE] = 0
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def map_batches(frame: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Applies ``function`` to slices of each Arrow batch of ``frame``.

    The frame must have a string column ``text``; a slice holds about
    ``SLICE_BYTES`` of it, and at least one row.
    """
    ship_package(frame.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield function(part)

    return frame.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(size, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(piece)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's offset (one more than texts)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def mix(value: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (a bijection)."""
    value = value ^ (value >> np.uint64(32))
    value = value * np.uint64(0xD6E8FEB86659FD93)
    value = value ^ (value >> np.uint64(29))
    value = value * np.uint64(0xA0761D6478BD642F)
    return value ^ (value >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each span of ``values`` from one start to the next.

    Zeros count as absent at the end of a span, so trailing separators do not
    change the hash."""
    global _powers
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    if len(_powers[0]) < len(values):
        n = max(len(values), SLICE_BYTES * 5 // 4)
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b)])) for b in (_BASE, _BASE_INVERSE))
    return mix(np.add.reduceat(values * _powers[0][:len(values)], starts) * _powers[1][starts])


@dataclass
class Words:
    """All words of a slice: byte spans, hashes, and each text's first word number."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of bytes other than ASCII white space, per text.

    ``lower`` hashes A-Z as a-z."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64))
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    heads = offsets[offsets < len(data)]
    begins[heads] = inside[heads]
    tails = offsets[offsets > 0] - 1
    stops[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    hashes = span_hashes((_LOWER_VALUE if lower else _BYTE_VALUE)[data], starts)
    return Words(starts, np.flatnonzero(stops) + 1, hashes, np.searchsorted(starts, offsets))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``size`` words from each word on, and whether they lie in one text."""
    n = len(found.hashes)
    value = np.zeros(n, dtype=np.uint64)
    for j in range(min(size, n)):
        value[:n - j] = value[:n - j] * _BASE + found.hashes[j:]
    end = np.repeat(found.first[1:], found.counts())
    return mix(value), np.arange(n) + size <= end


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct ``size``-word shingles as 64-bit hashes.

    Letters A-Z are lower-cased.  A text with fewer words has one shingle, its
    whole word sequence; a text without words has none."""
    data, offsets = text_bytes(column)
    found = words(data, offsets, lower=True)
    hashes, _ = windows(found, size)
    sets = []
    for start, end in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if end - start >= size:
            own = np.sort(hashes[start:end - size + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif end > start:
            whole = np.uint64(end - start)
            for value in found.hashes[start:end]:
                whole = mix(np.array([whole ^ value]))[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column with one entry per array."""
    ends = np.cumsum([0, *map(len, parts)])
    flat = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(kind.to_pandas_dtype(), copy=False), kind))

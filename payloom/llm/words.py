"""Vectorised words, lines and 64-bit hashes over the UTF-8 bytes of Arrow text columns.

Everything here works on one bounded chunk of rows inside a task. Words are runs of
bytes of one class, so no text is decoded and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MASK = (1 << 64) - 1
FACTOR = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(FACTOR, -1, 1 << 64)
SLICE = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_class(excluded: bytes) -> np.ndarray:
    """A table that is true for the bytes that belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


#: Words are whatever stands between ASCII white space.
SPACED = byte_class(b" \t\n\v\f\r")
#: Words are ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
#: ASCII capitals as small letters, all other bytes unchanged.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    def series(factor: int) -> np.ndarray:
        steps = np.full(SLICE + 1, factor, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return series(FACTOR), series(INVERSE)


def fold(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``, for ascending starts.

    Sums of value times power, taken from running sums, so overlapping ranges cost no more
    than disjoint ones. Works in slices of bounded memory; a range longer than a slice is
    summed on its own.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    powers, inverses = _powers()
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = int(np.searchsorted(starts, base + SLICE // 2))
        stop = int(ends[i:j].max())
        if stop - base > SLICE:
            fits = ends[i:j] - base <= SLICE
            j = i + int(np.argmin(fits)) if fits[0] else i + 1
            stop = int(ends[i:j].max())
        if stop - base > SLICE:
            out[i] = _fold_long(values[base:stop])
            i = j
            continue
        sums = np.zeros(stop - base + 1, dtype=np.uint64)
        np.cumsum(values[base:stop] * powers[: stop - base], dtype=np.uint64, out=sums[1:])
        first = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[first]) * inverses[first]
        i = j
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _fold_long(values: np.ndarray) -> np.uint64:
    powers, _ = _powers()
    total, scale = 0, 1
    for i in range(0, len(values), SLICE):
        part = values[i : i + SLICE]
        total += scale * int((part * powers[: len(part)]).sum(dtype=np.uint64))
        scale = scale * int(powers[SLICE]) & MASK
    return np.uint64(total & MASK)


class Texts:
    """The words of a run of texts: byte ranges, and the first word of each text."""

    def __init__(self, column: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        size = len(column)
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + size + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        self.data = raw[ends[0] : ends[-1]] if size else raw[:0]
        self.offsets = ends - ends[0] if size else np.zeros(1, dtype=np.int64)
        if lower:
            self.data = LOWER[self.data]
        self.inside = inside = word_bytes[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        full = self.offsets[:-1] < self.offsets[1:]
        edges = self.offsets[:-1][full]
        begins[edges] = inside[edges]
        edges = self.offsets[1:][full] - 1
        stops[edges] = inside[edges]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        #: Words ``first[i]`` to ``first[i + 1]`` are those of text i.
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One hash per word."""
        return fold(ByteValues(self.data), self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> np.ndarray:
        """The first words of all runs of ``width`` words that stay inside one text."""
        room = np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))
        return np.flatnonzero(room >= width)

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


class ByteValues:
    """Bytes as well-spread 64-bit values, looked up slice by slice."""

    def __init__(self, data: np.ndarray):
        self.data = data

    def __getitem__(self, part: slice) -> np.ndarray:
        return BYTE_VALUES[self.data[part]]


def covered(size: int, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any range of ``width`` from a start."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def per_text(first: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Sums of a per-word column for each text."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        i = 0
        while i < len(ends):
            before = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(i, j - i)
            i = j

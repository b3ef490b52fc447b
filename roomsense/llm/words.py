"""Words, word hashes and word shingles of whole Arrow text columns, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. Null texts count as empty. All arrays are computed for many texts at
once, in slices of about a megabyte of text, so a task's memory does not follow its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20250901)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# ASCII bytes that are neither letters nor digits; all other bytes belong to terms.
NO_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_VALUE = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_BASE = 0x9E3779B97F4A7C15 | 3
_PLACES = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = _powers(_BASE, 1 << 10)
    down = _powers(pow(_BASE, -1, 1 << 64), 1 << 10)

    @classmethod
    def upto(cls, n: int) -> None:
        if len(cls.up) < n:
            size = 1 << int(n - 1).bit_length()
            cls.up = _powers(_BASE, size)
            cls.down = _powers(pow(_BASE, -1, 1 << 64), size)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of several texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    first: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column and the offset at which each starts."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def word_bounds(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text; ``gaps`` marks the bytes between words."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(gaps[data], out=inside[1:-1])
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[1:-1][cuts]
    closes[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def words(column: pa.Array, gaps: np.ndarray = _SPACE) -> Words:
    """64-bit hashes of the words of every text of a column; ``gaps`` marks the bytes between words."""
    data, offsets = text_bytes(column)
    starts, _, first = word_bounds(data, offsets, gaps)
    if not len(starts):
        return Words(np.zeros(0, dtype=np.uint64), first)
    _Powers.upto(len(data) + 1)
    values = _BYTE_VALUE[data]
    values[gaps[data]] = 0
    values *= _Powers.up[: len(data)]
    sums = np.add.reduceat(values, starts)
    return Words(mix(sums * _Powers.down[starts]), first)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the first of each text; a shorter text gives its whole sequence as one."""
    w, first = found.hashes, found.first
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    if not bounds[-1]:
        return np.zeros(0, dtype=np.uint64), bounds
    runs = np.zeros(len(w), dtype=np.uint64)
    for k in range(min(size, len(w))):
        runs[: len(w) - k] += w[k:] * _PLACES[k]
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], n)
    out = runs[at]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        parts = np.append(found.of(i) * _PLACES[: counts[i]], _PLACES[-1 - counts[i]])
        out[bounds[i]] = parts.sum(dtype=np.uint64)
    return mix(out), bounds

"""Words of many texts at once, as numpy arrays over Arrow's string buffers.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage return. Texts are taken
in slices of a few megabytes, so memory follows the slice (or one text longer than it), never the table. A null text
has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(20250901).integers(1, 2**63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, _U), np.ones(1, _U)]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(29))) * _U(0xA24BAED4963EE407)
    return h ^ (h >> _U(32))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, _U)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


class Words(NamedTuple):
    """Words of a slice of texts; positions are bytes in ``data``."""

    data: np.ndarray
    bounds: np.ndarray  #: where each text begins, and the end of the last
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  #: index of each text's first word, and the number of words
    key: np.ndarray  #: 64-bit hash of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` consecutive words within one text."""
        room = len(self.key) - n + 1
        if room <= 0:
            return np.zeros(0, np.int64), np.zeros(0, _U)
        h = self.key[:room].copy()
        for j in range(1, n):
            h *= _U(0xC2B2AE3D27D4EB4F)
            h += self.key[j : j + room]
        last = np.repeat(self.first[1:], self.counts)[:room]
        at = np.flatnonzero(np.arange(n, room + n) <= last)
        return at, mix(h[at])


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each value; nulls count as empty."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), bounds


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``low`` to ``high`` of about ``size`` bytes, with their bytes and offsets from 0."""
    data, bounds = buffers(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + size, "right")) - 1)
        yield low, high, data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]
        low = high


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans from ``start`` to ``end``."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE[data] * power[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def find(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words of the texts that lie one after another in ``data``."""
    inside = ~SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]  # a text ends its last word even if the next starts with one
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, bounds, start, end, np.searchsorted(start, bounds), span_keys(data, start, end))


def read(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Words of a string array, slice by slice; ``lower`` turns A-Z into a-z first."""
    for low, high, data, bounds in slices(column):
        yield low, high, find(LOWER[data] if lower else data, bounds)


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as differences, byte by byte, so that the shuffle's compression removes the zeros."""
    return np.diff(keys, prepend=_U(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(_U).ravel(), dtype=_U)

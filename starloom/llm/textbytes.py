"""Vectorised access to Arrow text columns: word bounds and rolling hashes of byte spans.

Texts are handled as UTF-8 bytes. Words are maximal runs of bytes other than the six ASCII
white-space characters. Work is done on slices of a few megabytes, so memory in a task follows
the slice (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BREAK = np.zeros(256, bool)
_BREAK[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, in place (a bijection)."""
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column and the offset at which each begins; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return content[at[0] : at[-1]], at - at[0]


def text_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold at most ``limit`` bytes, or one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~_BREAK[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | fresh[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | fresh[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


class RollingHash:
    """Rabin-Karp hashes of any byte span from one prefix sum, in arithmetic modulo 2**64."""

    def __init__(self) -> None:
        self._powers = np.ones(1, np.uint64)
        self._inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) >= n:
            return
        for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SYMBOLS[data] * self._powers[: len(data)], out=sums[1:])
        return sums

    def spans(self, prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans [start, end); equal bytes have equal hashes wherever they stand."""
        return mix((prefixes[ends] - prefixes[starts]) * self._inverse[starts])

    def grams(self, prefixes: np.ndarray, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from every position at which so many follow."""
        n = len(prefixes) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((prefixes[length:] - prefixes[:n]) * self._inverse[:n])


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in a sorted array."""
    if not len(ordered):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))


def covered(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of the intervals [start, end) as maximal intervals in ascending order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate(([True], starts[1:] > ends[:-1])))
    return starts[first], ends[np.concatenate((first[1:] - 1, [len(ends) - 1]))]

"""64-bit fingerprints of words and of every window of words or bytes, computed with numpy.

A sequence's fingerprint is a polynomial in its elements modulo 2**64, taken as a difference of two
prefix sums, so all windows of a text cost a few operations per element whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
SLICE_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]

_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of every value over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys; sorting is many times faster here than the hash table behind ``np.unique``."""
    keys = np.sort(keys)
    return keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=sums[1:])
    return sums


def between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of many spans of a sequence whose prefix sums are known."""
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(sums))[starts])


def spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of ``codes[start:end]`` for many spans."""
    return between(prefix_sums(codes), starts, ends)


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of ``codes[i:i + size]`` for every i at which it fits."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(codes)
    return mixed((sums[size:] - sums[:-size]) * _powers(_INVERSE, n))


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of about a megabyte: (first row, bytes, offsets of its rows)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, byte_codes: np.ndarray = BYTE_CODES) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of a run of texts, and each text's first word (with the total at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACES[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= inside[edges + 1]  # a text's first word is not the rest of the previous text's last
    finishes[edges - 1] |= inside[edges]
    starts = np.flatnonzero(begins)
    return spans(byte_codes[data], starts, np.flatnonzero(finishes) + 1), np.searchsorted(starts, offsets)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n elements lie in a window of ``size`` that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, n), -1)
    return np.cumsum(change[:-1]) > 0


def within_texts(offsets: np.ndarray, size: int, n: int) -> np.ndarray:
    """For each of n windows over a run of texts: whether it stays inside one text."""
    inside = np.ones(max(n, 0), bool)
    for k in np.unique(offsets[1:-1]):
        inside[max(0, k - size + 1) : k] = False
    return inside

"""Fingerprints of words and of windows over whole batches of texts, in numpy.

Texts are read straight from an Arrow column's buffers, so no Python object is
made per text or word. All sums wrap modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from itemflow.llm.common import kept

BASE = 0x9E3779B97F4A7C15 | 5
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a column of non-null texts, and where each text begins, with the end last."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut texts into runs [a, b) of at most ``most`` units, or of one text."""
    a = 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, "right")) - 1)
        yield a, b
        a = b


def powers(length: int, base: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``length`` of them."""
    room = 1 << max(12, int(length).bit_length())
    return kept(("powers", room, base), lambda: _powers(room, base)) if room <= 1 << 22 else _powers(room, base)


def _powers(length: int, base: int) -> np.ndarray:
    out = np.ones(length, np.uint64)
    n = 1
    while n < length:
        step = np.uint64(pow(base, n, 1 << 64))
        out[n : 2 * n] = out[: min(n, length - n)] * step
        n *= 2
    return out


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def codes(seed: int) -> np.ndarray:
    """A random odd 64-bit code for each byte value."""
    return np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end byte of every word, and the index of each text's first word, with the end last."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    stops = ~inside[1:]
    stops[first[first > 0] - 1] = True
    ends = np.flatnonzero(stops & inside[:-1]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1) -> np.ndarray:
    """A 64-bit fingerprint of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    byte = data[at + np.repeat(starts, lengths)]
    terms = codes(seed)[byte] * powers(lengths.max(), BASE)[at]
    return mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def window_hashes(units: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """A fingerprint of every ``length`` consecutive units (64-bit codes)."""
    n = len(units) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * powers(len(units), base)[: len(units)], out=sums[1:])
    inverse = pow(base, -1, 1 << 64)
    return mix((sums[length:] - sums[:n]) * powers(len(units), inverse)[:n])

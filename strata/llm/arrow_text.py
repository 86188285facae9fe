"""Whole-batch text primitives: words, lines and their hashes straight from Arrow's UTF-8 buffers.

All functions work on a flat ``uint8`` array of the texts' bytes and on offsets into it, so
a batch costs a fixed number of numpy passes, however many documents it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once. A longer document is worked on alone.
SLICE_BYTES = 1 << 19

_GENERATOR = np.random.default_rng(20240229)
_BYTE_CODES = _GENERATOR.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_RADIX = np.uint64(0x9E3779B97F4A7C13)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_RADIX), -1, 1 << 64))
_POSITION_CODES = _GENERATOR.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the radix and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_RADIX, _INVERSE):
            table = np.full(n, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        if n > 4 * SLICE_BYTES:  # for one very long word; not kept
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, one after the other, and the n + 1 offsets between them. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(at) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents with at most ``most`` bytes each, or one longer document."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; all others stay."""
    return _LOWER[data]


def spans(solid: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of ``solid`` bytes that cross no document border: their starts and ends,
    and for each document border the number of runs before it."""
    if not len(solid):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    borders = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[borders] = solid[borders]
    ends = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[ends] = solid[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; the spans are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(int(np.searchsorted(ends, starts[i] + SLICE_BYTES, side="right")), i + 1)
        lo, hi = int(starts[i]), int(ends[j - 1])
        power, inverse = _power_tables(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data[lo:hi]] * power[: hi - lo], out=sums[1:], dtype=np.uint64)
        a, b = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = mixed((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        i = j
    return out


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring items, by its first item. Runs may cross documents."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:n] * _POSITION_CODES[0]
    for k in range(1, size):
        total += words[k : k + n] * _POSITION_CODES[k % 64]
    return mixed(total)


def sequence_hash(words: np.ndarray) -> np.uint64:
    """One hash of a whole short sequence (fewer than 64 items), other than that of any longer window."""
    return mixed((words * _POSITION_CODES[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))[0]


def code_points(data: np.ndarray) -> np.ndarray:
    """True at each byte that begins a character."""
    return (data & 0xC0) != 0x80

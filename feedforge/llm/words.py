"""Words and word shingles of whole texts as 64-bit hashes, a batch at a time.

A word is a maximal run of bytes other than space, tab, newline, vertical
tab, form feed and carriage return; A-Z count as a-z.  The functions read the
bytes of an Arrow string column directly, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SHORT_SALT = 0x9E3779B97F4A7C15  # keeps whole short texts apart from full shingles

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += 1
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False
_BASE = 0x100000001B3


def _powers(n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, _BASE, np.uint64)]))


_POWERS = _powers(256)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about CHUNK_BYTES: (first row, bytes, text borders).

    A null text counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(borders, borders[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[borders[first]:borders[last]], borders[first:last + 1] - borders[first]
        first = last


def word_hashes(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, number of words before each text border)."""
    global _POWERS
    inside = _IN_WORD[data]
    if not inside.any():
        return np.zeros(0, np.uint64), np.zeros(len(borders), np.int64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = borders[(borders > 0) & (borders < len(data))]
    begins[cuts] = inside[cuts]
    before = np.concatenate([[0], np.cumsum(begins)])[borders]
    kept = np.flatnonzero(inside)
    starts = np.flatnonzero(begins[kept])
    lengths = np.diff(np.append(starts, len(kept)))
    if lengths.max() >= len(_POWERS):
        _POWERS = _powers(int(lengths.max()))
    place = np.arange(len(kept)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(_LOWER[data[kept]] * _POWERS[place], starts)
    return mix(sums ^ (lengths.astype(np.uint64) << np.uint64(48))), before


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct ``size``-word shingles as sorted hashes.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    # Unrelated factors: evenly spaced ones would give "a b b a" and "b a a b" the same sum.
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, borders in text_chunks(texts):
        hashes, before = word_hashes(data, borders)
        n = max(len(hashes) - size + 1, 0)
        full = np.zeros(n, np.uint64)
        for k, factor in enumerate(factors):
            full += hashes[k:k + n] * factor
        full = mix(full)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            if b - a >= size:
                row = np.sort(full[a:b - size + 1])
                yield row[np.concatenate([[True], row[1:] != row[:-1]])]
            elif b > a:
                short = np.full(1, SHORT_SALT * (b - a) & (1 << 64) - 1, np.uint64)
                for k in range(b - a):
                    short += hashes[a + k:a + k + 1] * factors[k]
                yield mix(short)
            else:
                yield np.zeros(0, np.uint64)

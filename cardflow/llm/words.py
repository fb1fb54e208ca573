"""Vectorised words and word windows over UTF-8 text.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Words are compared by 64-bit hashes of their bytes with A-Z lower-cased.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
FOLD = mix(_FOLDED + np.uint64(1))
EXACT = mix(np.arange(1, 257, dtype=np.uint64))


class Words(NamedTuple):
    """Words of several texts in order: their text's row, byte range and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each row's first word; n + 1 values


def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if length <= 2 * _BLOCK:
        length = 2 * _BLOCK
        if length not in _tables:
            _tables[length] = _powers(_BASE, length), _powers(pow(_BASE, -1, 1 << 64), length)
        return _tables[length]
    return _powers(_BASE, length), _powers(pow(_BASE, -1, 1 << 64), length)


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of each byte range; ``start`` and ``end`` both rise. Works block by block."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        low = int(start[i])
        j = max(i + 1, int(np.searchsorted(end, low + _BLOCK, "right")))
        high = int(end[j - 1])
        power, inverse = _power_tables(high - low)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * power[:high - low], out=total[1:])
        out[i:j] = (total[end[i:j] - low] - total[start[i:j] - low]) * inverse[start[i:j] - low]
        i = j
    return mix(out)


def find_words(data: np.ndarray, bounds: np.ndarray, fold_case: bool = True) -> Words:
    """The words of every text in ``data``, whose rows lie between ``bounds``."""
    rows = len(bounds) - 1
    inside = np.concatenate([[False], ~SPACES[data], [False]])
    opens = inside[1:] & ~inside[:-1]  # position i: a word starts at i
    closes = inside[:-1] & ~inside[1:]  # position i: a word ends before i
    edges = bounds[1:-1]
    cut = edges[inside[edges] & inside[edges + 1]]  # a word must not run on into the next text
    opens[cut] = closes[cut] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    first = np.searchsorted(start, bounds)
    row = np.repeat(np.arange(rows), np.diff(first))
    return Words(row, start, end, range_hashes(data, start, end, FOLD if fold_case else EXACT), first)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; empty if there are fewer words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:k + count]
    return mix(out)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word windows of each text, row by row, and the n + 1 bounds of the rows.

    A text of fewer words has one shingle, the whole sequence; one without words has none.
    """
    windows = window_hashes(words.hash, size)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(windows[a:b - size + 1]))
        elif b > a:
            sets.append(window_hashes(words.hash[a:b], b - a) ^ np.uint64(b - a))
        else:
            sets.append(np.empty(0, np.uint64))
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return np.concatenate([np.empty(0, np.uint64), *sets]), bounds

"""Words and word windows of whole batches of texts, hashed with vectorised arithmetic.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  All of these are single bytes in UTF-8, so words are found
on bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, for ``size`` positions."""
    if len(_powers.get("up", ())) < size:
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch in text order: row, byte range and hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of texts stored end to end in ``data`` with row ``offsets``."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], word[:-1]))
    after = np.concatenate((word[1:], [False]))
    start = np.flatnonzero(word & (~before | edge[:-1]))
    end = np.flatnonzero(word & (~after | edge[1:])) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * down[start])
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, end, hashes)


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word index and hash of every run of ``width`` words inside one row."""
    count = len(words.hash) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total = total * _STEP + words.hash[k:k + count]
    inside = np.flatnonzero(words.row[:count] == words.row[width - 1:])
    return inside, mixed(total[inside])


def shingles(words: Words, rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle, ordered by row.

    A text of fewer than ``width`` words, but at least one, has one shingle: all of it.
    """
    first, hashes = windows(words, width)
    row = words.row[first]
    counts = np.bincount(words.row, minlength=rows)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if not len(short):
        return row, hashes
    begins = np.searchsorted(words.row, short)
    total = counts[short].astype(np.uint64)
    for k in range(width - 1):
        there = counts[short] > k
        total[there] = total[there] * _STEP + words.hash[begins[there] + k]
    row, hashes = np.concatenate((row, short)), np.concatenate((hashes, mixed(total)))
    order = np.argsort(row, kind="stable")
    return row[order], hashes[order]

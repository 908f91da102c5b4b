"""Minimal perfect hash over a set of 64-bit keys, built and asked in numpy."""

from __future__ import annotations

import numpy as np

from shelfwise.llm.words import mix

#: Bits for each key that a level has to place.
SPACE = 2


def build(keys: np.ndarray) -> np.ndarray:
    """Levels of bits: each key owns one bit of the first level in which no other
    remaining key falls on its place.  The rank of that bit is its index."""
    levels = []
    while len(keys):
        place = _place(keys, len(levels), SPACE * len(keys))
        alone = np.bincount(place, minlength=SPACE * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[place]]
    sizes = np.array([len(levels), *map(len, levels)], np.int64)
    return np.concatenate([sizes.view(np.uint8), np.packbits(np.concatenate(levels) if levels else np.zeros(0, bool))])


def index(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The index of each key: 0 to n - 1, a different one for each of the n keys
    that the table was built over.  Other keys get any index, or -1."""
    n = int(table[:8].view(np.int64)[0])
    sizes = table[8 : 8 + 8 * n].view(np.int64)
    bits = np.unpackbits(table[8 + 8 * n :], count=int(sizes.sum())).astype(bool)
    rank, found, left, start = np.cumsum(bits) - 1, np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        place = start + _place(keys[left], level, int(size))
        owned = bits[place]
        found[left[owned]] = rank[place[owned]]
        left, start = left[~owned], start + int(size)
    return found


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

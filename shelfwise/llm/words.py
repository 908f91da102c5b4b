"""Vectorised scanning of whole texts: words, lines and hashes of word runs.

A batch of texts is scanned as one byte array, so the cost per word is a few
numpy operations and no Python object is made for it.  Words are runs of bytes
other than ``\\x20`` and ``\\x09`` to ``\\x0D``; in UTF-8 this never splits a
character.  A hash is a polynomial over per-byte random values modulo 2**64,
taken from running sums (any run costs one subtraction), then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are scanned in slices of about this many bytes; a longer text is a
#: slice of its own.
SLICE_BYTES = 1 << 20

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True

#: A fixed random value for each byte, and the same with A-Z read as a-z.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, SLICE_BYTES + 2), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHasher:
    """Hashes of any runs ``values[start:end]`` of one sequence."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(_BASE, len(values)), out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _power(_INVERSE, len(self._sums))
        return mix((self._sums[end] - self._sums[start]) * shift[start])


class TextSlice:
    """Words of consecutive texts.

    ``first_word[r]`` to ``first_word[r + 1]`` are the words of text ``r``;
    ``start`` and ``end`` are their byte positions in ``data``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = False):
        self.data, self.offsets = data, offsets
        self.rows = len(offsets) - 1
        self._values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)
        inside = ~IS_SPACE[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first_word = np.searchsorted(self.start, offsets)
        self.n_words = np.diff(self.first_word)
        self._bytes: RunHasher | None = None
        self._hashes: np.ndarray | None = None

    def run_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte runs."""
        if self._bytes is None:
            self._bytes = RunHasher(self._values[self.data])
        return self._bytes(start, end)

    @property
    def word_hash(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = self.run_hash(self.start, self.end)
        return self._hashes

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.n_words)

    def windows(self, size: int) -> Windows:
        """Every run of ``size`` consecutive words that lies in one text."""
        row = self.row_of_word()
        at = np.arange(len(row))
        fits = at + size <= self.first_word[1:][row]
        at, row = at[fits], row[fits]
        return Windows(at, row, RunHasher(self.word_hash)(at, at + size))

    def lines(self) -> Lines:
        """All lines, split at \\n; an empty text is one empty line."""
        breaks = np.flatnonzero(self.data == 0x0A)
        row = np.concatenate([np.arange(self.rows), np.searchsorted(self.offsets, breaks, "right") - 1])
        start = np.concatenate([self.offsets[:-1], breaks + 1])
        order = np.lexsort((start, row))
        row, start = row[order], start[order]
        end = self.offsets[row + 1]
        within = row[1:] == row[:-1]
        end[:-1][within] = start[1:][within] - 1
        return Lines(row, start, end, np.searchsorted(self.start, start), np.searchsorted(self.start, end))

    def per_row(self, flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Sums of ``flags`` between consecutive ``edges``."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[edges])


class Windows(NamedTuple):
    at: np.ndarray  # index of the first word
    row: np.ndarray  # text
    hash: np.ndarray


class Lines(NamedTuple):
    row: np.ndarray  # text
    start: np.ndarray  # first byte
    end: np.ndarray  # byte after the last
    first_word: np.ndarray
    past_word: np.ndarray  # word after the last


def slices(texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> Iterator[tuple[int, TextSlice]]:
    """Scan a string column; yields the first row of each slice and the slice.
    A null text is scanned as an empty one."""
    for base, data, offsets in byte_slices(texts):
        yield base, TextSlice(data, offsets, fold_case)


def byte_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """UTF-8 bytes of consecutive texts with their offsets, and the first row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(ends, ends[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop

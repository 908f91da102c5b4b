"""Byte-pair encoding of whole texts by tree reduction, and decoding.

Greedy encoding merges the pair of neighbours with the lowest rank, again and
again.  Its result has a local test: tokens are the encoding of their joined
bytes if and only if each two neighbours are the encoding of theirs.  (The first
merge across a border between two tokens would be made in the same way with
these two alone, since ranks order the merges inside them alike.)  So encodings
form a monoid.  A piece is halved, the halves are encoded, and the two results
are joined by encoding a window around the seam anew.  The window grows until
both tokens at its edges stand beside neighbours that pass the test; the tokens
outside are then final.  Halves repeat far more often than whole pieces, and
the costs of a very long piece grow little faster than its length.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.llm.frames import with_arrays, with_fields

#: Splits a text into the pieces that are encoded apart.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longest piece that is merged without halving it, in bytes.
LEAF = 3

#: Longest byte strings whose encoding is remembered.
SHORT = 16

#: Encodings that a worker remembers for words, and for each kind of part.
WORDS, PARTS = 400_000, 150_000

#: Tokens in one batch of results, about.
BATCH_TOKENS = 1 << 20


class _Memo(dict):
    """A function's results.  Frequent arguments come early, so the first ones
    are remembered and later ones computed again."""

    def __init__(self, function: Callable, limit: int = PARTS):
        super().__init__()
        self._function, self._limit = function, limit

    def __missing__(self, key):
        value = self._function(key)
        if len(self) < self._limit:
            self[key] = value
        return value


class TreeEncoder:
    """Encodes and decodes texts by a vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(PATTERN).findall
        self._double_space = regex.compile(r"\s\s").search
        self._halves = _Memo(self._reduce)
        self._windows = _Memo(self._merge)
        self._final = _Memo(lambda pair: self._merge(self.bytes_of[pair[0]] + self.bytes_of[pair[1]]) == pair)
        self._plain = _Memo(self._piece)
        self._spaced = _Memo(lambda word: self._piece(" " + word) if word.isalpha() else self._pieces(" " + word), WORDS)

    def encode(self, text: str) -> Iterable[int]:
        """The ids of ``text``.  A piece never reaches over a single space into
        the word before it, so usual texts are looked up word by word."""
        if self._double_space(text):
            return self._pieces(text)
        first, *words = text.split(" ")
        return chain(self._pieces(first), chain.from_iterable(map(self._spaced.__getitem__, words)))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes of ``ids``, concatenated up a tree."""
        parts = list(map(self.bytes_of.__getitem__, ids))
        while len(parts) > 1:
            parts = [b"".join(parts[i : i + 256]) for i in range(0, len(parts), 256)]
        return parts[0] if parts else b""

    def _pieces(self, text: str) -> tuple[int, ...]:
        spaced, plain = self._spaced, self._plain
        found = (spaced[p[1:]] if p[0] == " " and p[1:].isalpha() else plain[p] for p in self._split(text))
        return tuple(chain.from_iterable(found))

    def _piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        rank = self.ranks.get(data)
        return self._reduce(data) if rank is None else (rank,)

    def _reduce(self, data: bytes) -> tuple[int, ...]:
        if len(data) <= LEAF:
            return self._merge(data)
        middle = len(data) // 2
        reduce = self._halves.__getitem__ if middle < SHORT else self._reduce
        return self._join(reduce(data[:middle]), reduce(data[middle:]))

    def _join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        if self._final[left[-1], right[0]]:
            return left + right
        reach = 1
        while True:
            before, after = left[:-reach], right[reach:]
            seam = b"".join(map(self.bytes_of.__getitem__, left[-reach:] + right[:reach]))
            window = self._windows[seam] if len(seam) <= SHORT else self._merge(seam)
            if (not before or self._final[before[-1], window[0]]) and (not after or self._final[window[-1], after[0]]):
                return before + window + after
            reach *= 2

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Greedy merging; the leftmost of equal ranks goes first."""
        size, rank_of = len(data), self.ranks.get
        following, previous = list(range(1, size + 1)), list(range(-1, size - 1))
        pairs = [(rank, i, i + 1, i + 2) for i in range(size - 1) if (rank := rank_of(data[i : i + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, start, middle, end = heappop(pairs)
            if following[start] != middle or following[middle] != end:
                continue  # one side has been merged meanwhile
            following[start], following[middle] = end, -1
            if end < size:
                previous[end] = start
                if (rank := rank_of(data[start : following[end]])) is not None:
                    heappush(pairs, (rank, start, end, following[end]))
            if start:
                before = previous[start]
                if (rank := rank_of(data[before:end])) is not None:
                    heappush(pairs, (rank, before, start, end))
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[data[at : following[at]]])
            at = following[at]
        return tuple(ids)


def read_vocabulary(path: str) -> bytes:
    """The content of a rank file: one token a line, in base64, and its rank."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder_of(vocabulary: bytes) -> TreeEncoder:
    """One encoder for a worker's tasks, so that what it remembers lasts."""
    return TreeEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())})


def encode_texts(docs: DataFrame, vocabulary_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` without the text, with its token ids as an array.

    Special tokens are not known: their names are ordinary text.  A null or
    empty text has no ids.  The vocabulary file is read by the driver and sent
    to the workers; a column named ``ids_col`` is replaced."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    fields = with_fields(docs.schema, {ids_col: T.ArrayType(T.IntegerType())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary.value)
        for batch in batches:
            for rows, ids, ends in encoded(encoder, batch, text_col):
                yield with_arrays(rows, {ids_col: pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))}, drop=(text_col,))

    return docs.mapInArrow(encode, T.StructType([f for f in fields if f.name != text_col]))


def encoded(
    encoder: TreeEncoder, batch: pa.RecordBatch, text_col: str, end: tuple[int, ...] = ()
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with all their ids, ``end`` after each text's, and offsets."""
    ids: list[int] = []
    ends, begin = [0], 0
    for row, text in enumerate(batch[text_col]):
        ids.extend(encoder.encode(text.as_py() or ""))
        ids.extend(end)
        ends.append(len(ids))
        if len(ids) >= BATCH_TOKENS or row + 1 == len(batch):
            yield batch.slice(begin, row + 1 - begin), np.array(ids, np.int32), np.array(ends, np.int32)
            ids, ends, begin = [], [0], row + 1


def decode_ids(tokens: DataFrame, vocabulary_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that the ids stand for; null ids give none."""
    vocabulary = tokens.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(vocabulary.value)
        for batch in batches:
            texts = [encoder.decode(ids.values.to_pylist() if ids.is_valid else ()) for ids in batch[ids_col]]
            yield with_arrays(batch, {bytes_col: pa.array(texts, pa.binary())})

    return tokens.mapInArrow(decode, with_fields(tokens.schema, {bytes_col: T.BinaryType()}))

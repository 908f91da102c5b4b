"""Packing of documents into training sequences of one length.

Documents that resemble each other should share sequences.  Each is placed in a
few dimensions by the mean of fixed random directions of its tokens (a projected
bag of hashed tokens), and gets its position on a Hilbert curve through that
space as key.  Documents are sorted by key over all partitions, laid end to end
and cut wherever a sequence is full.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.byte_pairs import PATTERN, encoded, encoder_of, read_vocabulary
from shelfwise.llm.words import mix
from shelfwise.session import materialize

DIMENSIONS, BITS = 3, 16

#: Directions of hashed tokens.
_DIRECTIONS = np.random.default_rng(9).normal(size=(1 << 12, DIMENSIONS)).astype(np.float32)

#: ``tiktoken`` fails on runs of white space of about a million characters.
LONG_GAP = 100_000
_LONG_GAP = re.compile(rf"\s{{{LONG_GAP}}}")

_PIECE = "doc long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, vocabulary_path: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there.

    Every document ends in ``end_id``, which is all that a null or empty text
    has.  Sequences hold ``length`` ids.  What is left at the end of a partition
    goes into sequences whose lengths are powers of two, so nothing is padded.
    Repeated rows are packed as often as they occur, rows with a null id too.
    """
    content = read_vocabulary(vocabulary_path)
    width = "<u2" if max(content.count(b"\n"), end_id) < (1 << 16) - 1 else "<u4"
    vocabulary = docs.sparkSession.sparkContext.broadcast(content)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    # Stored once: sorting by range reads its input twice.
    tokens = texts.mapInArrow(
        lambda b: _tokens(b, fast_encoder_of(vocabulary.value), end_id, width), "doc long, key long, packed binary"
    )
    tokens = materialize(tokens)
    by_curve = tokens.repartitionByRange("key", "doc").sortWithinPartitions("key", "doc")
    return by_curve.mapInArrow(lambda b: _cut(b, length, width), _PIECE).withColumnRenamed("doc", id_col)


class FastEncoder:
    """The ids of a rank file by ``tiktoken``, for texts of any length."""

    def __init__(self, vocabulary: bytes):
        self._tree = encoder_of(vocabulary)
        self._library = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=self._tree.ranks, special_tokens={})

    def encode(self, text: str) -> Iterable[int]:
        if len(text) >= LONG_GAP and _LONG_GAP.search(text):
            return self._tree.encode(text)
        return self._library.encode_ordinary(text)


@lru_cache(maxsize=2)
def fast_encoder_of(vocabulary: bytes) -> FastEncoder:
    """One encoder for all tasks of a worker."""
    return FastEncoder(vocabulary)


def _tokens(batches: Iterator[pa.RecordBatch], encoder: FastEncoder, end_id: int, width: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, ids, ends in encoded(encoder, batch, "text", end=(end_id,)):
            place = np.add.reduceat(_DIRECTIONS[mix(ids.astype(np.uint64)) & np.uint64(len(_DIRECTIONS) - 1)], ends[:-1])
            place /= np.diff(ends)[:, None]
            packed = ids.astype(width).tobytes()
            at = pa.array((ends * np.dtype(width).itemsize).astype(np.int32))
            binary = pa.Array.from_buffers(pa.binary(), len(rows), [None, at.buffers()[1], pa.py_buffer(packed)])
            yield pa.RecordBatch.from_pydict({"doc": rows["doc"], "key": hilbert_key(place), "packed": binary})


def hilbert_key(place: np.ndarray) -> np.ndarray:
    """Position on the Hilbert curve of points around 0, one a row."""
    cells = 1 << BITS
    axes = list(np.clip((place.T * 0.5 + 0.5) * cells, 0, cells - 1).astype(np.int64))
    for bit in reversed(range(1, BITS)):
        low = (1 << bit) - 1
        for i in range(len(axes)):
            high = (axes[i] >> bit) & 1 == 1
            swapped = np.where(high, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = axes[0] ^ np.where(high, low, swapped)
            axes[i] = axes[i] ^ swapped if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(1, BITS):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(turn)
    for bit in reversed(range(BITS)):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> bit) & 1
    return key


def _cut(batches: Iterator[pa.RecordBatch], length: int, width: str) -> Iterator[pa.RecordBatch]:
    """Cuts the partition's documents into pieces; the last, unfilled sequence is
    held back and cut anew into powers of two."""
    sequence, filled = TaskContext.get().partitionId() << 33, 0
    done: list[tuple] = []
    held: list[tuple] = []
    for batch in batches:
        for doc, packed in zip(batch["doc"].to_pylist(), batch["packed"]):
            ids = np.frombuffer(packed.as_buffer(), width).astype("<u4")
            start = 0
            while start < len(ids):
                piece = ids[start : start + length - filled]
                held.append((doc, start, piece, len(ids), sequence, filled))
                start += len(piece)
                filled += len(piece)
                if filled == length:
                    done += held
                    held, sequence, filled = [], sequence + 1, 0
        if done:
            yield _pieces(done)
            done = []
    room = 0
    for doc, start, ids, doc_tokens, _, _ in held:
        while len(ids):
            if not room:
                size = room = 1 << (filled.bit_length() - 1)
            piece = ids[:room]
            done.append((doc, start, piece, doc_tokens, sequence, size - room))
            start, ids = start + len(piece), ids[len(piece) :]
            room, filled = room - len(piece), filled - len(piece)
            sequence += not room
    if done:
        yield _pieces(done)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    doc, start, ids, doc_tokens, sequence, offset = zip(*rows)
    columns = {
        "doc": doc,
        "start": start,
        "length": list(map(len, ids)),
        "ids": [piece.tobytes() for piece in ids],
        "doc_tokens": doc_tokens,
        "sequence_id": sequence,
        "offset": offset,
    }
    return pa.RecordBatch.from_pydict({name: pa.array(x, pa.binary() if name == "ids" else pa.int64()) for name, x in columns.items()})

"""Counts that describe the form of a text, taken in one pass over whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.llm.frames import with_arrays, with_fields
from shelfwise.llm.words import TextSlice, mix, slices

SYMBOLS = b"#*$%&|<>"
MARKS = b".,;:!?\"'()[]{}-_/\\+=@^`~"

#: The counts that :func:`text_statistics` adds, in this order.
COUNTS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",  # characters of SYMBOLS
    "n_dup_lines",  # lines with a word that equal an earlier line of the text
    "n_repeat_words",  # words in 3-word windows that occur twice or more in the text
    "n_marks",  # characters of MARKS
    "n_capitals",  # A-Z
    "n_digits",  # 0-9
)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with :data:`COUNTS` as long columns in place of the text.  A null
    text counts as an empty one: all counts are 0.  Columns of ``docs`` that bear
    a count's name are replaced."""
    fields = with_fields(docs.schema, {name: T.LongType() for name in COUNTS})
    fields = T.StructType([f for f in fields if f.name != text_col])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_counts(part) for _, part in slices(batch[text_col])]
            table = np.concatenate(parts) if parts else np.zeros((0, len(COUNTS)), np.int64)
            yield with_arrays(batch, {name: pa.array(table[:, i]) for i, name in enumerate(COUNTS)}, (text_col,))

    return docs.mapInArrow(count, fields)


def _members(chars: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(chars)] = True
    return found


_IS_SYMBOL, _IS_MARK = _members(SYMBOLS), _members(MARKS)


def _counts(part: TextSlice) -> np.ndarray:
    data, edges = part.data, part.offsets
    begins_char = (data & 0xC0) != 0x80
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[part.start] += 1
    in_word[part.end] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    return np.stack(
        [
            part.n_words,
            part.per_row(begins_char & in_word, edges),
            part.per_row(_IS_SYMBOL[data], edges),
            _repeated_lines(part),
            _repeated_words(part),
            part.per_row(_IS_MARK[data], edges),
            part.per_row((data >= 65) & (data <= 90), edges),
            part.per_row((data >= 48) & (data <= 57), edges),
        ],
        axis=1,
    ).astype(np.int64)


def _repeated_lines(part: TextSlice) -> np.ndarray:
    lines = part.lines()
    with_word = lines.first_word < lines.past_word
    row = lines.row[with_word]
    hashes = part.run_hash(lines.start[with_word], lines.end[with_word])
    _, firsts = np.unique(hashes ^ mix(row.astype(np.uint64)), return_index=True)
    return np.bincount(row, minlength=part.rows) - np.bincount(row[firsts], minlength=part.rows)


def _repeated_words(part: TextSlice, size: int = 3) -> np.ndarray:
    runs = part.windows(size)
    key = runs.hash ^ np.repeat(mix(np.arange(part.rows, dtype=np.uint64)), np.maximum(part.n_words - size + 1, 0))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key) + 1, bool)
    twice[:-1][1:] = same
    twice[:-1][:-1] |= same
    covered = np.zeros(len(part.start), bool)
    at = runs.at[order[twice[:-1]]]
    for shift in range(size):
        covered[at + shift] = True
    return part.per_row(covered, part.first_word)

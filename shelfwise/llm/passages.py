"""Removal of passages that repeat across documents.

A window is ``size`` consecutive words.  A word is removed when a window that
covers it also starts in a document with a smaller id.  Hashing and shuffling
every window would cost several times the corpus, so windows are sought through
anchors: shorter runs of ``size - PERIOD + 1`` words that are hashed only where
their position modulo ``PERIOD`` lies in a difference cover.  For any two
positions there is a shift below ``PERIOD`` that brings both into the cover, so
two equal windows always share an anchor.  Only windows around anchors that
several documents hold are then hashed in full and compared.

Hot passages do not pile up: within a batch of documents one document stands
for all that hold the same run, so a run held by a third of a corpus sends one
row per batch to its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.frames import with_arrays, with_fields
from shelfwise.llm.words import mix, slices

#: Every difference modulo PERIOD is a difference of two members of COVER.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)

_SIGHTING = "key long, doc long, at int, known boolean"


def remove_repeated_passages(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept_text`` (the words that stay, joined by one space),
    ``n_words`` and ``n_removed``.

    Windows are judged on the input, not on what is left.  A null text has no
    words.  Rows with a null id, and texts of fewer than ``size`` words, lose
    nothing.  Repeated rows with one id are one document and all stay; they
    should hold the same text.  Ids are integers; ``size`` must exceed ``PERIOD``.
    """
    if size <= PERIOD:
        raise ValueError(f"size must be over {PERIOD}")
    texts = docs.select(id_col, text_col)
    by_key = Window.partitionBy("key")

    anchors = texts.dropna().mapInArrow(lambda batches: _anchors(batches, size - PERIOD + 1), _SIGHTING)
    shared = anchors.withColumn("known", F.col("known") | (F.min("doc").over(by_key) < F.max("doc").over(by_key)))
    # Left joins of the same columns both times: then Spark deals the texts by document once for both.
    anchored = texts.join(_positions(shared, "__anchors"), F.col(id_col) == F.col("__doc"), "left")
    windows = anchored.mapInArrow(lambda batches: _windows(batches, size), _SIGHTING)
    later = windows.withColumn("known", F.col("known") | (F.min("doc").over(by_key) < F.col("doc")))

    found = _positions(later, "__repeats")
    new = {"kept_text": T.StringType(), "n_words": T.LongType(), "n_removed": T.LongType()}
    return docs.join(found, F.col(id_col) == F.col("__doc"), "left").drop("__doc").mapInArrow(
        lambda batches: _cut(batches, size, text_col), with_fields(docs.schema, new)
    )


def _positions(sightings: DataFrame, name: str) -> DataFrame:
    """The positions of known runs, one array per document."""
    return sightings.where("known").groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("at").alias(name))


def _sightings(key: np.ndarray, doc: np.ndarray, at: np.ndarray, count_first: bool) -> pa.RecordBatch:
    """One row per run.  Only rows of the smallest document that holds a run
    keep its hash as their key; the others are known to repeat, and are dealt
    by document.  With ``count_first``, the first document's runs are known
    too if others here share them."""
    order = np.lexsort((doc, key))
    key, doc, at = key[order], doc[order], at[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    group = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    later = doc != doc[starts][group] if len(key) else new
    known = later
    if count_first and len(key):
        known = np.logical_or.reduceat(later, starts)[group]
    key = np.where(later, mix(doc.astype(np.uint64)), key)
    return pa.RecordBatch.from_pydict(
        {"key": key.view(np.int64), "doc": doc.astype(np.int64), "at": at.astype(np.int32), "known": known}
    )


def _joined(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate(column) for column in zip(*parts))


def _anchors(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    in_cover = np.isin(np.arange(PERIOD), COVER)
    for batch in batches:
        docs, parts = batch.column(0).to_numpy(), []
        for base, part in slices(batch.column(1)):
            runs = part.windows(size)
            at = runs.at - part.first_word[runs.row]
            chosen = in_cover[at % PERIOD]
            parts.append((runs.hash[chosen], docs[base + runs.row[chosen]], at[chosen]))
        if parts:
            yield _sightings(*_joined(parts), count_first=True)


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(batch["__anchors"].is_valid())
        docs, anchors, parts = batch.column(0).to_numpy(), batch["__anchors"], []
        for base, part in slices(batch.column(1)):
            runs = part.windows(size)
            near = np.zeros(len(part.start) + 1, np.int64)
            mine = anchors.slice(base, part.rows)
            row = np.repeat(np.arange(part.rows), mine.value_lengths().to_numpy())
            at = mine.flatten().to_numpy()
            inside = at < part.n_words[row]
            anchor = part.first_word[row[inside]] + at[inside]
            first = np.maximum(anchor - PERIOD + 1, part.first_word[row[inside]])
            np.add.at(near, first, 1)
            np.add.at(near, anchor + 1, -1)
            chosen = np.cumsum(near)[runs.at] > 0
            at = runs.at - part.first_word[runs.row]
            parts.append((runs.hash[chosen], docs[base + runs.row[chosen]], at[chosen]))
        if parts:
            yield _sightings(*_joined(parts), count_first=False)


def _cut(batches: Iterator[pa.RecordBatch], size: int, text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_words, n_removed = [], [], []
        for text, repeats in zip(batch[text_col], batch["__repeats"]):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            if repeats.is_valid:
                edges = np.zeros(len(words) + size + 1, np.int64)
                at = repeats.values.to_numpy()
                at = at[at + size <= len(words)]
                edges[at] += 1
                edges[at + size] -= 1
                stays = np.cumsum(edges)[: len(words)] == 0
                words = [words[i] for i in np.flatnonzero(stays)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        counts = {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
        new = {"kept_text": pa.array(kept, pa.string()), **counts}
        yield with_arrays(batch, new, drop=("__repeats",))

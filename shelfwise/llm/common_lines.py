"""Removal of lines that many documents hold, such as menus and licence notes.

Lines are counted by hash.  Each shard of the distinct hashes is indexed by a
minimal perfect hash into two compact arrays: a fingerprint, which tells other
lines apart, and the number of documents.  Documents then ask these arrays about
their lines' hashes; lines themselves are never joined or shuffled.

A line that a third of all documents hold sends a third of all questions to one
shard, so a shard's arrays are handed to as many tasks as its questions need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm import perfect_hash
from shelfwise.llm.frames import with_arrays, with_fields
from shelfwise.llm.words import Lines, TextSlice, mix, slices
from shelfwise.session import materialize

#: Distinct lines in a shard, and questions that one task answers, on average.
SHARD_LINES, TASK_QUESTIONS = 1 << 18, 1 << 20


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, keep_first: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``kept_text`` (the lines that stay, joined by \\n),
    ``n_lines`` and ``n_dropped``.

    Lines are compared without white space at their ends and with A-Z read as
    a-z.  A line held by at least ``min_docs`` documents is dropped from all of
    them; with ``keep_first``, the one with the smallest id keeps it.  Lines of
    white space alone stay.  A null text is one empty line.  Rows with a null id
    lose nothing.  Repeated rows with one id count as so many documents.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    lines = materialize(texts.mapInArrow(_line_keys, "doc long, line long"))
    counts = materialize(lines.groupBy("line").agg(F.count("*").alias("n"), F.min("doc").alias("first")))

    n_shards = 1 + counts.count() // SHARD_LINES
    shard = F.pmod(F.col("line"), F.lit(n_shards)).cast("int").alias("shard")
    shards = counts.select("*", shard).groupBy("shard").applyInPandas(
        _index_shard, "shard int, table binary, prints binary, counts binary, firsts binary, tasks int"
    )
    shards = materialize(shards)
    questions = lines.select("*", shard).join(shards.select("shard", F.col("tasks").alias("n_tasks")), "shard")
    questions = questions.select("shard", F.pmod(F.xxhash64("doc"), "n_tasks").cast("int").alias("task"), "doc", "line")
    task = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task")
    arrays = shards.select("shard", task, "table", "prints", "counts", "firsts")
    common = questions.groupBy("shard", "task").cogroup(arrays.groupBy("shard", "task")).applyInPandas(
        lambda asked, held: _ask(asked, held, min_docs, keep_first), "__doc long, line long"
    )

    dropped = common.groupBy("__doc").agg(F.collect_set("line").alias("__common"))
    new = {"kept_text": T.StringType(), "n_lines": T.LongType(), "n_dropped": T.LongType()}
    return docs.join(dropped, F.col(id_col).cast("long") == F.col("__doc"), "left").drop("__doc").mapInArrow(
        lambda batches: _cut(batches, text_col), with_fields(docs.schema, new)
    )


def _keys(part: TextSlice) -> tuple[Lines, np.ndarray, np.ndarray]:
    """All lines, which of them hold a word, and the keys of these."""
    lines = part.lines()
    full = np.flatnonzero(lines.first_word < lines.past_word)
    return lines, full, part.run_hash(part.start[lines.first_word[full]], part.end[lines.past_word[full] - 1])


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for base, part in slices(batch["text"], fold_case=True):
            lines, full, keys = _keys(part)
            row = lines.row[full]
            _, firsts = np.unique(keys ^ mix(row.astype(np.uint64)), return_index=True)
            docs = batch["doc"].to_numpy()[base + row[firsts]]
            yield pa.RecordBatch.from_pydict({"doc": docs, "line": keys[firsts].view(np.int64)})


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys) >> np.uint64(32)).astype(np.uint32)


def _index_shard(frame: pd.DataFrame) -> pd.DataFrame:
    keys = frame["line"].to_numpy().view(np.uint64)
    table = perfect_hash.build(keys)
    order = np.argsort(perfect_hash.index(table, keys))
    arrays = {
        "table": table,
        "prints": _prints(keys)[order],
        "counts": np.minimum(frame["n"].to_numpy(), (1 << 32) - 1).astype(np.uint32)[order],
        "firsts": frame["first"].to_numpy()[order],
    }
    tasks = 1 + int(frame["n"].sum()) // TASK_QUESTIONS
    return pd.DataFrame({"shard": frame["shard"].iloc[:1], **{k: [v.tobytes()] for k, v in arrays.items()}, "tasks": tasks})


def _ask(asked: pd.DataFrame, held: pd.DataFrame, min_docs: int, keep_first: bool) -> pd.DataFrame:
    """The lines among those asked about that many documents hold."""
    if len(asked):
        shard = held.iloc[0]
        keys = asked["line"].to_numpy().view(np.uint64)
        at = perfect_hash.index(np.frombuffer(shard["table"], np.uint8), keys)
        common = (at >= 0) & (np.frombuffer(shard["prints"], np.uint32)[at] == _prints(keys))
        common &= np.frombuffer(shard["counts"], np.uint32)[at] >= min_docs
        if keep_first:
            common &= np.frombuffer(shard["firsts"], np.int64)[at] != asked["doc"].to_numpy()
        asked = asked[common]
    return pd.DataFrame({"__doc": asked["doc"], "line": asked["line"]})


def _cut(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_lines, n_dropped = [], [], []
        for base, part in slices(batch[text_col], fold_case=True):
            lines, full, keys = _keys(part)
            common = batch["__common"].slice(base, part.rows)
            row = np.repeat(np.arange(part.rows, dtype=np.uint64), common.value_lengths().fill_null(0).to_numpy())
            drop = np.zeros(len(lines.row), bool)
            drop[full] = np.isin(keys ^ mix(lines.row[full].astype(np.uint64)), common.flatten().to_numpy().view(np.uint64) ^ mix(row))
            ends = np.searchsorted(lines.row, np.arange(part.rows + 1))
            gone = part.per_row(drop, ends)
            for i, text in enumerate(batch[text_col].slice(base, part.rows).to_pylist()):
                text = text or ""
                if gone[i]:
                    stays = ~drop[ends[i] : ends[i + 1]]
                    text = "\n".join(line for line, stay in zip(text.split("\n"), stays) if stay)
                kept.append(text)
            n_lines.append(np.diff(ends))
            n_dropped.append(gone)
        counts = [np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (n_lines, n_dropped)]
        new = {"kept_text": pa.array(kept, pa.string()), "n_lines": pa.array(counts[0]), "n_dropped": pa.array(counts[1])}
        yield with_arrays(batch, new, drop=("__common",))

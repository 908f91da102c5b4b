"""Prepares the documents of a corpus for training, stage by stage.

Every stage takes ``(spark, docs, folder)`` and works on all that the stage
before it kept.  All but the last return the columns of ``documents``; the last
returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common_lines import drop_common_lines
from shelfwise.llm.near_copies import near_duplicate_groups
from shelfwise.llm.outliers import judge_quality
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.passages import remove_repeated_passages
from shelfwise.session import materialize


def keep_usual_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that the quality rules reject."""
    return _without(docs, judge_quality(docs))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that ten or more documents hold stay in the first of them only, so
    that a text with many copies is not lost altogether.  Documents that are left
    without a word go."""
    cut = drop_common_lines(docs, min_docs=10, keep_first=True)
    emptied = (F.col("n_dropped") > 0) & ~F.col("kept_text").rlike(r"\S")
    return _with_text(docs, cut.where(~emptied), F.col("kept_text"), "n_dropped")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its 5-word shingles."""
    return _without(docs, near_duplicate_groups(docs, shingle=5, percent=80))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of 50 words or more stay in the first document that holds them."""
    return _with_text(docs, remove_repeated_passages(docs, size=50), F.col("kept_text"), "n_removed")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 2048 token ids, similar documents side by side."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_usual_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passage removal", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; what each returns is stored for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs


def _without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` without those that ``judged`` does not keep.  A row without an id
    cannot be judged and stays."""
    return docs.join(judged.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def _with_text(docs: DataFrame, cut: DataFrame, text: Column, n_cut: str) -> DataFrame:
    """The columns of ``docs`` with the new text and its length where something
    was cut, and as they were elsewhere."""
    new = {"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return cut.select(*(F.when(F.col(n_cut) > 0, new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in docs.columns))

"""Corpus jobs over the tables of one folder.

Each job takes ``(spark, folder)``, applies one operator to a whole table and
returns a compact result: digests stand for the texts that the operator gives.
Tokenizer vocabularies are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.byte_pairs import decode_ids, encode_texts
from shelfwise.llm.common_lines import drop_common_lines
from shelfwise.llm.html_text import extract_text
from shelfwise.llm.near_copies import near_duplicate_groups
from shelfwise.llm.near_vectors import near_vector_groups
from shelfwise.llm.outliers import judge_quality
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.passages import remove_repeated_passages
from shelfwise.llm.personal_data import KINDS, find_personal_data
from shelfwise.llm.phrases import collocations
from shelfwise.llm.preferences import score_quality
from shelfwise.llm.source_terms import source_divergence
from shelfwise.llm.toxicity import score_toxicity

#: Documents are predicted to have label 1 from this score on.
BORDER = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label at a cosine of 0.93 or more."""
    return near_vector_groups(_table(spark, folder, "embeddings"), limit=0.93)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes that they decode to."""
    vocabulary = _vocabulary("byte_bpe_multi_50k.tiktoken")
    tokens = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    digests = tokens.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"))
    return decode_ids(digests, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document holds."""
    cut = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"), size=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more documents hold."""
    cut = drop_common_lines(_table(spark, folder, "documents").select("doc_id", "text"), min_docs=10)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def _held_out(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _table(spark, folder, "labels").select("doc_id", F.col(name).alias("label"))


def _predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= BORDER).cast("int").alias("predicted"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    held_out = _held_out(4, 2)
    labels = _labels(spark, folder, "toxic").where(~held_out)
    return _predictions(score_toxicity(_table(spark, folder, "documents"), labels), held_out)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their 4-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), shingle=4, percent=80)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    held_out = _held_out(5, 0)
    labels = _labels(spark, folder, "quality").where(~held_out)
    return _predictions(score_quality(_table(spark, folder, "documents"), labels, border=BORDER), held_out)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Form of every document, and whether it is usual for its language and source."""
    judged = judge_quality(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048."""
    pieces = pack_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken"), length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(_table(spark, folder, "pages"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: ``base_sha256`` stands for the
    spans in the usual forms, ``spans`` lists these and the added ones."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    usual = F.filter("spans", lambda span: ~span["added"])
    kinds = F.transform(usual, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(usual), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return source_divergence(_table(spark, folder, "documents"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's strongest phrases of two to five words."""
    return collocations(_table(spark, folder, "documents"))

"""A quality score learnt from preferences between pairs of documents.

The Bradley-Terry model gives each document a strength, here a linear function
of its features; the odds that one is preferred to another are the exponential
of the difference of their strengths.  Fitting is a logistic regression on
feature differences of pairs, so it learns an order of documents and does not
depend on how many of them are good.  The border between good and bad is then
set at a quantile of the strengths.

All pairs would grow with the square of the labels.  Labelled documents are dealt
at random to small blocks instead, and every better one of a block is paired with
every worse one.  Each step of the fit sums over the blocks where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.statistics import COUNTS, text_statistics
from shelfwise.session import materialize


#: Columns of :func:`features`.
N_FEATURES = 16

#: Documents of the rarer and of the commoner label in a block, about.
FEW, MANY = 32, 256


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    border: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id and ``score``, from 0 to 1; higher means
    that label 1 is likelier.

    ``labels`` has the ids and the label (0 or 1) in a column ``label``.  The model
    is fitted on all labelled documents.  Scores are placed so that a share of these
    as large as that of label 0 lies below ``border``.  Null and empty texts get the
    score of a text without words.  With one kind of label only, all scores are
    ``border``.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    stats = materialize(text_statistics(texts))
    known = labels.where("label is not null").select(F.col(id_col).alias("id"), F.col("label").cast("int").alias("label"))
    model = fit(known.join(stats, "id"), border)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({id_col: frame["id"], "score": model.score(features(frame))})

    return stats.mapInPandas(score, f"{id_col} {dict(docs.dtypes)[id_col]}, score double")


def features(stats: pd.DataFrame) -> np.ndarray:
    """Smoothed shares of a text's counts, and their squares."""
    n = {name: stats[name].to_numpy(float) for name in COUNTS}
    words, chars = n["n_words"] + 10, n["word_chars"] + 50
    shares = [np.log(chars / words), np.log(words) / 5]
    shares += [np.sqrt(n[name] / words) for name in ("n_symbols", "n_dup_lines", "n_repeat_words", "n_marks")]
    shares += [np.sqrt(n[name] / chars) for name in ("n_capitals", "n_digits")]
    linear = np.stack(shares, axis=1)
    return np.concatenate([linear, linear**2], axis=1)


class PreferenceModel:
    def __init__(self, center: np.ndarray, weights: np.ndarray, shift: float):
        self.center, self.weights, self.shift = center, weights, shift

    def strength(self, x: np.ndarray) -> np.ndarray:
        return (x - self.center) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.strength(x) + self.shift, -500, 500)))


def fit(labelled: DataFrame, border: float, penalty: float = 1e-4, steps: int = 30) -> PreferenceModel:
    """Newton's method on the logistic loss of the pairs' differences."""
    at_border = float(np.log(border / (1 - border)))

    def with_features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "label": frame["label"], "x": list(features(frame))})

    id_type = dict(labelled.dtypes)["id"]
    known = materialize(labelled.where("label in (0, 1)").mapInPandas(with_features, f"id {id_type}, label int, x array<double>"))
    counts = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return PreferenceModel(np.zeros(N_FEATURES), np.zeros(N_FEATURES), at_border)
    blocks = materialize(pair_blocks(known, counts))
    weights = np.zeros(N_FEATURES)
    for _ in range(steps):
        n_pairs, slope, bend = _slopes(blocks, weights)
        slope = slope / n_pairs - penalty * weights
        change = np.linalg.solve(bend / n_pairs + penalty * np.eye(N_FEATURES), slope)
        weights += change
        if np.abs(change).max() < 1e-6 * (1 + np.abs(weights).max()):
            break
    center = np.array(known.agg(F.array(*(F.avg(F.col("x")[i]) for i in range(N_FEATURES)))).first()[0])
    model = PreferenceModel(center, weights, 0.0)
    strength = sum((F.col("x")[i] - float(center[i])) * float(weights[i]) for i in range(N_FEATURES))
    # Between the last document below the border and the first above it.
    n, low = sum(counts.values()), counts[0]
    around = F.percentile_approx(strength, [(low - 0.5) / n, (low + 0.5) / n], 1_000_000)
    below, above = known.agg(around).first()[0]
    model.shift = at_border - (below * low + above * (n - low)) / n
    return model


def pair_blocks(known: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Blocks of labelled documents, with the features of the ``better`` and of the
    ``worse`` ones in a row each.  Those of the commoner label lie in one block;
    the rarer ones are copied to several if they are far fewer."""
    rarer = min(counts, key=lambda label: (counts[label], label))
    groups = max(1, counts[rarer] // FEW)
    slices = max(1, counts[1 - rarer] // (groups * MANY))
    group = F.pmod(F.xxhash64("id"), F.lit(groups))
    one = F.array(F.pmod(F.xxhash64("id", F.lit("slice")), F.lit(slices)))
    place = F.when(F.col("label") == rarer, F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).otherwise(one)
    dealt = known.select(group.alias("group"), F.explode(place).alias("slice"), "label", "x")
    sides = [F.flatten(F.collect_list(F.when(F.col("label") == label, F.col("x")))).alias(name) for label, name in ((1, "better"), (0, "worse"))]
    return dealt.groupBy("group", "slice").agg(*sides).select("better", "worse")


def _slopes(blocks: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Number of pairs, and the sums of their loss's first and second slopes."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n_pairs, slope, bend = 0, np.zeros(N_FEATURES), np.zeros((N_FEATURES, N_FEATURES))
        for frame in frames:
            for better, worse in zip(frame["better"], frame["worse"]):
                good, bad = np.reshape(better, (-1, N_FEATURES)), np.reshape(worse, (-1, N_FEATURES))
                apart = (good @ weights)[:, None] - (bad @ weights)[None, :]
                doubt = 1 / (1 + np.exp(np.clip(apart, -500, 500)))
                n_pairs += doubt.size
                slope += doubt.sum(axis=1) @ good - doubt.sum(axis=0) @ bad
                sway = doubt * (1 - doubt)
                across = good.T @ sway @ bad
                bend += (good * sway.sum(axis=1)[:, None]).T @ good + (bad * sway.sum(axis=0)[:, None]).T @ bad - across - across.T
        yield pd.DataFrame({"sums": [np.concatenate([[n_pairs], slope, bend.ravel()])]})

    # One short row from each task.
    sums = np.sum([row.sums for row in blocks.mapInPandas(add, "sums array<double>").collect()], axis=0)
    return sums[0], sums[1 : 1 + N_FEATURES], sums[1 + N_FEATURES :].reshape(N_FEATURES, N_FEATURES)

"""Rejection of documents whose form is unlike that of their language and source.

The usual form is estimated robustly, by the minimum covariance determinant:
from a start at medians and quartile ranges, concentration steps keep the three
quarters of a group's rows that lie nearest to its centre and take the mean and
covariance of these alone, so junk among the rows does not widen what counts as
usual.  Texts of one and the same form, such as copies, count once.  Every step is
a grouped aggregation over a narrow table, with partial sums made before the
shuffle, and the rows of a large source meet its usual form in many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.statistics import text_statistics
from shelfwise.session import materialize

#: Words and characters of usual text that are added to each text's own, so
#: that ratios of short texts scatter little more than those of long ones.
PRIOR_WORDS, PRIOR_CHARS = 50, 250

FORM = ("word_length", "symbols", "capitals", "marks", "repeats")

#: Forms from which a covariance is estimated, at least.
LEAST_FORMS = 5 * len(FORM)

#: So many groups' usual forms are broadcast (a few megabytes).  Of more, each is
#: sent to SHARES places, among which the group's rows are dealt.
MOST_BROADCAST, SHARES = 10_000, 32

#: Share of a group's rows that a concentration step keeps, and the chi-squared
#: quantile of that share for len(FORM) dimensions.
KEPT_SHARE, KEPT_QUANTILE = 0.75, 6.626

#: Scatter (standard deviation) that every feature is granted at least, so that
#: a group whose texts never hold a symbol does not reject one that holds two.
LEAST_SCATTER = 0.04

#: Distances are scaled up by this factor at most, which leaves half of the least
#: scatter.
MOST_SCALE = 4


def form_features() -> dict[str, Column]:
    """Transformed statistics, near to normal for ordinary texts."""
    words, chars = F.col("n_words") + PRIOR_WORDS, F.col("word_chars") + PRIOR_CHARS
    return {
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "capitals": F.sqrt(F.col("n_capitals") / chars),
        "marks": F.sqrt(F.col("n_marks") / words),
        # Not rooted: a few repeated words are common in good texts, too.
        "repeats": F.col("n_repeat_words") / words,
    }


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    groups: Sequence[str] = ("lang", "source"),
    cutoff: float = 150.0,
    min_rows: int = 200,
    steps: int = 3,
) -> DataFrame:
    """One row per document: its id, text statistics, ``base_failed``,
    ``distance`` (squared Mahalanobis distance to the usual form of its group;
    null if ``base_failed``) and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words and texts in which over
    half of the words stand in repeated 3-word windows; estimates are made from
    the other texts.  These are kept up to the distance ``cutoff``, which lies
    far beyond what a normal distribution allows, as forms of short texts have
    long tails and junk lies much further out.  Groups of
    fewer than ``min_rows`` such texts are judged together with the other small
    ones of the first group column; if these are still few, by the usual form of
    all texts with that value, and if those are few, too, with all that are left
    over or, in the end, by the usual form of all texts.  Medians and quartile
    ranges serve as the usual form where so few forms are known (fewer than
    LEAST_FORMS) that they do not determine a covariance.  Null group values form
    groups like any other value.  A null text counts as empty.  Repeated rows are
    judged each, alike where they are equal.
    """
    named = [F.col(id_col), F.col(text_col).alias("text"), *(F.col(c).cast("string").alias(f"group{i}") for i, c in enumerate(groups))]
    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * 50
    stats = text_statistics(docs.select(*named)).withColumn("base_failed", (F.col("n_words") < 50) | repeated)
    stats = materialize(_with_cells(stats, id_col, len(groups), min_rows))
    form = stats.where("not base_failed").select(F.explode("informs").alias("cell"), F.array(*form_features().values()).alias("x"))
    form = materialize(form.distinct())

    few = stats.select("cell").distinct().count() <= MOST_BROADCAST
    usual = usual_forms(form, few, steps)
    # Where most rows are alike, their reach is near 0; without a bound, the scale
    # would take back the least scatter.
    scale = (F.lit(KEPT_QUANTILE) / F.greatest("reach", F.lit(KEPT_QUANTILE / MOST_SCALE))).alias("scale")
    usual = materialize(usual.join(_reach(form, usual, few), "cell").select("cell", "center", "precision", scale))

    judged = _beside(stats.withColumn("x", F.array(*form_features().values())), usual, few, id_col, "left")
    distance = F.when(~F.col("base_failed"), _distance() * F.col("scale"))
    usual_form = F.coalesce(F.col("distance") <= cutoff, F.lit(True))
    judged = judged.withColumn("distance", distance).withColumn("kept", ~F.col("base_failed") & usual_form)
    return judged.drop("x", "cell", "informs", "center", "precision", "scale", *(f"group{i}" for i in range(len(groups))))


def _with_cells(stats: DataFrame, id_col: str, n_groups: int, min_rows: int) -> DataFrame:
    """Adds ``cell``, the group that a row is judged with, and ``informs``, the
    groups whose usual form it helps to estimate."""
    keys = [F.coalesce(F.concat(F.lit("="), f"group{i}"), F.lit("-")) for i in range(n_groups)]
    stats = stats.withColumn("cell", F.to_json(F.array(*keys))).withColumn("wider", keys[0])
    usable = F.count(F.when(~F.col("base_failed"), 1))
    sizes = materialize(stats.groupBy("cell", "wider").agg(usable.alias("n")))
    few = sizes.count() <= MOST_BROADCAST
    n_small = F.coalesce(F.sum(F.when(F.col("n") < min_rows, F.col("n"))), F.lit(0))
    wide = sizes.groupBy("wider").agg(F.sum("n").alias("n_wider"), n_small.alias("n_small"))
    judged_with = (
        F.when(F.col("n") >= min_rows, F.col("cell"))
        .when(F.col("n_small") >= min_rows, F.concat(F.lit("small "), "wider"))
        .when(F.col("n_wider") >= min_rows, F.col("wider"))
        .otherwise("rest")
    )
    cells = materialize(sizes.join(wide, "wider").withColumn("judged_with", judged_with))
    n_rest = cells.where("judged_with = 'rest'").agg(F.sum("n")).first()[0] or 0
    few_left = 0 < n_rest < min_rows
    if few_left:
        cells = cells.withColumn("judged_with", F.when(F.col("judged_with") == "rest", "all").otherwise(F.col("judged_with")))
    lends = F.col("n_small").between(1, min_rows - 1) & (F.col("n_wider") >= min_rows)
    informs = F.array("judged_with", F.when(lends, F.col("wider")), F.lit("all" if few_left else None).cast("string"))
    cells = cells.select("cell", "judged_with", F.array_distinct(F.array_compact(informs)).alias("informs"))
    return _beside(stats, cells, few, id_col).drop("cell", "wider").withColumnRenamed("judged_with", "cell")


def _beside(rows: DataFrame, groups: DataFrame, few: bool, spread: str, how: str = "inner") -> DataFrame:
    """``rows`` with the values of their cell in ``groups``.  No task gets all rows
    of a large cell: ``spread`` is a column that differs between them."""
    if few:
        return rows.join(F.broadcast(groups), "cell", how)
    dealt = rows.withColumn("share", F.pmod(F.xxhash64(spread), F.lit(SHARES)))
    copies = groups.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    return dealt.join(copies, ["cell", "share"], how).drop("share")


def usual_forms(form: DataFrame, few: bool, steps: int) -> DataFrame:
    """``cell, center, precision`` of the forms ``cell, x``, by ``steps``
    concentration steps from medians and quartile ranges.  ``few`` cells may be
    broadcast."""
    start = materialize(_start(form))
    usual = start.where(F.col("n") >= LEAST_FORMS).drop("n")
    for _ in range(steps):
        usual = materialize(_concentrate(form, usual, few))
    return usual.union(start.where(F.col("n") < LEAST_FORMS).drop("n"))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
    apart = [F.col("x")[i] - F.col("center")[i] for i in range(len(FORM))]
    terms = [apart[i] * apart[j] * F.col("precision")[i * len(FORM) + j] for i in range(len(FORM)) for j in range(len(FORM))]
    return sum(terms[1:], terms[0])


def _reach(form: DataFrame, usual: DataFrame, few: bool) -> DataFrame:
    """The distance within which KEPT_SHARE of each cell's rows lie."""
    return _beside(form, usual, few, "x").groupBy("cell").agg(F.percentile_approx(_distance(), KEPT_SHARE, 1000).alias("reach"))


def _start(form: DataFrame) -> DataFrame:
    """Medians and quartile ranges of the cells, and their numbers of rows."""
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(len(FORM))]
    scatter = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(LEAST_SCATTER)) for i in range(len(FORM))]
    precision = [1 / (scatter[i] * scatter[i]) if i == j else F.lit(0.0) for i in range(len(FORM)) for j in range(len(FORM))]
    center = F.array(*(F.col(f"q{i}")[1] for i in range(len(FORM))))
    cells = form.groupBy("cell").agg(F.count("*").alias("n"), *quartiles)
    return cells.select("cell", center.alias("center"), F.array(*precision).alias("precision"), "n")


def _concentrate(form: DataFrame, usual: DataFrame, few: bool) -> DataFrame:
    """Centre and precision of the rows nearest to the last centre."""
    usual = usual.join(_reach(form, usual, few), "cell")
    near = _beside(form, usual, few, "x").where(_distance() <= F.col("reach"))
    x = [F.col("x")[i] for i in range(len(FORM))]
    means = F.array(*(F.avg(a) for a in x)).alias("center")
    products = F.array(*(F.avg(a * b) for a in x for b in x)).alias("products")
    return near.groupBy("cell").agg(means, products).mapInPandas(_invert, "cell string, center array<double>, precision array<double>")


def _invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    size = len(FORM)
    for frame in frames:
        precision = []
        for center, products in zip(frame["center"], frame["products"]):
            covariance = np.reshape(products, (size, size)) - np.outer(center, center)
            precision.append(np.linalg.inv(covariance + np.eye(size) * LEAST_SCATTER**2).ravel())
        yield pd.DataFrame({"cell": frame["cell"], "center": frame["center"], "precision": precision})

"""Lasting changes in how much of a product family a store sells.

A store's weekly level is compared with that of all stores, so that seasons and
chain-wide growth do not count.  Each series is then cut into runs of steady weeks:
a cut must explain more than the noise of the series would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import exact_sum
from shelfwise.session import materialize

#: Fewest weeks in a run, the price of a run in variances of the noise (times the
#: logarithm of the series' length), and the least variance assumed.
SHORTEST, RUN_PRICE, LEAST_VARIANCE = 8, 4.0, 0.001

#: Median distance of two draws from a normal distribution of variance 1.
USUAL_STEP = 0.954

_RUNS = "store_nbr long, family string, from_week date, to_week date, weeks long, level double, change_pct double"


def level_shifts(lines: DataFrame) -> DataFrame:
    """One row per run of weeks in which a store's sales of a family kept their level.

    ``level`` is the store's sales of the family per day with sales lines, as a
    multiple of all stores'; ``change_pct`` compares it with the run before.  Weeks
    start on Monday; those in which either level is not positive are left out."""
    week = F.trunc("date", "week").alias("week")
    days = lines.groupBy("date", "store_nbr", "family").agg(exact_sum("sales").alias("sold"))
    stores = days.groupBy("store_nbr", "family", week).agg(exact_sum("sold").alias("sold"), F.count("*").alias("days"))
    # Stored, since the chain's level is made of them, too.
    stores = materialize(stores)
    chain = stores.groupBy("family", "week").agg((exact_sum("sold") / F.sum("days")).alias("usual"))
    both = stores.join(chain, ["family", "week"]).withColumn("own", F.col("sold") / F.col("days"))
    usable = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("own", "usual")]
    ratio = F.ln(F.col("own") / F.col("usual")).alias("x")
    # A series has one entry a week: the calendar bounds it.
    series = both.where(usable[0] & usable[1]).select("store_nbr", "family", F.struct("week", ratio).alias("entry"))
    series = series.groupBy("store_nbr", "family").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    series = series.select("store_nbr", "family", F.col("entries.week").alias("week"), F.col("entries.x").alias("x"))
    return series.mapInPandas(_runs_of_batches, _RUNS)


def _runs_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for store, family, week, x in batch[["store_nbr", "family", "week", "x"]].itertuples(index=False):
            starts = steady_runs(x)
            last = None
            for start, end in zip(starts, [*starts[1:], len(x)]):
                level = float(np.exp(np.mean(x[start:end])))
                change = None if last is None else (level / last - 1) * 100
                rows.append((store, family, week[start], week[end - 1], end - start, level, change))
                last = level
        yield pd.DataFrame(rows, columns=["store_nbr", "family", "from_week", "to_week", "weeks", "level", "change_pct"])


def steady_runs(x: np.ndarray) -> list[int]:
    """First positions of the runs that ``x`` is best split into: squared distances
    from the runs' means plus a price per run are least, and of equal splits the one
    with fewer runs is taken."""
    n = len(x)
    if n < 2 * SHORTEST:
        return [0]
    step = np.median(np.abs(np.diff(x))) / USUAL_STEP
    price = RUN_PRICE * max(LEAST_VARIANCE, step * step) * np.log(n)
    x = x - x.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    cost, runs, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0.0
    for end in range(SHORTEST, n + 1):
        start = np.arange(end - SHORTEST + 1)
        inside = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + np.maximum(inside, 0.0) + price
        # Sums differ in their last digits by the way they are added up.
        equal = np.flatnonzero(total <= total.min() + 1e-12)
        best = equal[np.argmin(runs[equal])]
        cost[end], runs[end], cut[end] = total[best], runs[best] + 1, best
    starts = [int(cut[n])]
    while starts[0]:
        starts.insert(0, int(cut[starts[0]]))
    return starts

"""What moves a family's sales, with all drivers weighed together.

A least-squares fit needs only sums of products, so the sales lines are read once
and summed per store and family; each family is then solved from one small matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRIVERS = ("promotion", "national_holiday", "weekend", "oil_price", "trend")

#: Day 0 of the trend, which counts in years of 365 days.
TREND_START = "2013-01-01"

#: A driver that varies less than this per line is constant, and drivers whose
#: correlation matrix has a smaller eigenvalue than the second depend on each other.
#: Both lie far above rounding errors.
LEAST_VARIANCE, LEAST_EIGENVALUE = 1e-22, 1e-11

_PAIRS = list(combinations_with_replacement((*DRIVERS, "y"), 2))


def sales_drivers(lines: DataFrame, oil: DataFrame, holidays: DataFrame) -> DataFrame:
    """The effect of each driver on the logarithm of a line's sales, per family.

    Every store has a constant of its own.  ``oil`` holds the price of each sales date
    and ``holidays`` one row a date.  Lines without positive sales, a promotion count or
    an oil price are left out.  An effect is null where the lines cannot tell it from the
    stores' constants or from other drivers; ``std_error`` also if nothing is left to
    estimate it from."""
    # Both have one row for a day of the calendar.
    prices = F.broadcast(oil.where((F.col("oil_price") > 0) & (F.col("oil_price") < float("inf"))).select("date", "oil_price"))
    national = F.broadcast(holidays.where("national").select("date", F.lit(1.0).alias("national_holiday")))
    kept = lines.where((F.col("sales") > 0) & (F.col("sales") < float("inf")) & F.col("onpromotion").isNotNull())
    rows = kept.join(prices, "date").join(national, "date", "left").select(
        "family",
        "store_nbr",
        (F.col("onpromotion") > 0).cast("double").alias("promotion"),
        F.coalesce("national_holiday", F.lit(0.0)).alias("national_holiday"),
        F.dayofweek("date").isin(1, 7).cast("double").alias("weekend"),
        F.ln("oil_price").alias("oil_price"),
        (F.datediff("date", F.lit(TREND_START).cast("date")) / 365).alias("trend"),
        F.ln("sales").alias("y"),
    )
    # Products of distances from the store's means: its constant is thereby fitted.
    n = F.count("*")
    products = [(F.covar_pop(a, b) * n).alias(f"{a}*{b}") for a, b in _PAIRS]
    stores = rows.groupBy("family", "store_nbr").agg(n.alias("lines"), *products)
    sums = [F.sum(F.col(f"`{a}*{b}`")) for a, b in _PAIRS]
    families = stores.groupBy("family").agg(F.sum("lines").alias("lines"), F.count("*").alias("stores"), F.array(*sums).alias("products"))
    return families.mapInPandas(_solve_batches, "family string, driver string, lines long, effect double, std_error double")


def _solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for family, lines, stores, products in batch[["family", "lines", "stores", "products"]].itertuples(index=False):
            effects, errors = solve(products, lines, stores)
            rows += [(family, d, lines, e, s) for d, e, s in zip(DRIVERS, effects, errors)]
        yield pd.DataFrame(rows, columns=["family", "driver", "lines", "effect", "std_error"])


def solve(products: np.ndarray, lines: int, stores: int) -> tuple[list[float | None], list[float | None]]:
    """Effects and their standard errors from the sums of products of each two
    drivers, and of drivers and ``y``, in the order of their combinations."""
    k = len(DRIVERS)
    full = np.zeros((k + 1, k + 1))
    full[np.triu_indices(k + 1)] = products
    full += np.triu(full, 1).T
    spread = np.diag(full)[:k]
    varies = np.flatnonzero(spread > LEAST_VARIANCE * lines)
    scale = np.sqrt(spread[varies])
    values, vectors = np.linalg.eigh(full[np.ix_(varies, varies)] / np.outer(scale, scale))
    free = values > LEAST_EIGENVALUE
    inverse = (vectors[:, free] / values[free]) @ vectors[:, free].T / np.outer(scale, scale)
    with_y = full[varies, k]
    fitted = inverse @ with_y
    left = lines - stores - int(free.sum())
    noise = max(full[k, k] - fitted @ with_y, 0.0) / left if left > 0 else None
    effects, errors = [None] * k, [None] * k
    for at, driver in enumerate(varies):
        if np.all(np.abs(vectors[at, ~free]) < 1e-5):
            effects[driver] = float(fitted[at])
            errors[driver] = None if noise is None else float(np.sqrt(noise * inverse[at, at]))
    return effects, errors

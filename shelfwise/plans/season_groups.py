"""Stores grouped by the yearly pattern of their sales.

Groups are fitted from many starts on a bounded sample of patterns, and the best
fit is then refined over all stores until no store is nearer to another group.
Patterns are summed in whole units of a trillionth, so neither the order of rows nor the number
of tasks changes a group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfwise.functions.numeric import exact_sum
from shelfwise.session import materialize

GROUPS, MONTHS = 5, 12

#: Different patterns in the sample, and starts tried on it.
SAMPLE, STARTS = 2000, 200

_SCALE = 1e12


def store_profiles(lines: DataFrame) -> DataFrame:
    """``profile``: how many times a store's usual daily sales it sells in each month,
    January first, over its years with sales in all months.  Null without such a year."""
    days = lines.groupBy("store_nbr", "date").agg(exact_sum("sales").alias("sold"))
    year, month = F.year("date").alias("year"), F.month("date").alias("month")
    months = days.groupBy("store_nbr", year, month).agg((exact_sum("sold") / F.count("*")).alias("mean"))
    entries = F.sort_array(F.collect_list(F.struct("month", "mean")))["mean"].alias("means")
    years = months.groupBy("store_nbr", "year").agg(entries, F.avg("mean").alias("usual"))
    counts = (F.size("means") == MONTHS) & (F.col("usual") > 0) & (F.col("usual") < float("inf"))
    profile = F.array(*(F.avg(F.when(counts, F.col("means")[i] / F.col("usual"))) for i in range(MONTHS)))
    found = years.groupBy("store_nbr").agg(profile.alias("profile"))
    return found.withColumn("profile", F.when(F.col("profile")[0].isNotNull(), F.col("profile")))


def store_season_groups(lines: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Each store's profile, its group, and its distance from the group's mean profile.

    Groups are numbered by size, the largest first, and equal ones by their lowest
    store.  Fewer different profiles than ``groups`` make a group each.  Stores without
    a profile have no group."""
    stores = materialize(store_profiles(lines))
    known = stores.where("profile is not null").withColumn("whole", F.transform("profile", lambda v: F.rint(v * _SCALE).cast("long")))
    patterns = known.groupBy("whole").agg(F.count("*").alias("stores"))
    sample = patterns.orderBy(F.xxhash64("whole"), "whole").limit(SAMPLE).collect()
    if not sample:
        return stores.select("store_nbr", F.lit(None).cast("int").alias("group_id"), F.lit(None).cast("double").alias("distance"), "profile")
    centres = fit_centres(np.array([r.whole for r in sample]) / _SCALE, np.array([r.stores for r in sample], float), groups)

    seen: set[bytes] = set()
    while centres.tobytes() not in seen:
        seen.add(centres.tobytes())
        assigned = known.withColumn("place", _nearest(centres))
        sums = [F.sum(F.col("whole")[i].cast(DecimalType(38, 0))).alias(f"m{i}") for i in range(MONTHS)]
        found = assigned.groupBy("place").agg(F.count("*").alias("stores"), F.min("store_nbr").alias("lowest"), *sums).collect()
        centres = centres.copy()
        for row in found:
            centres[row.place] = [float(row[f"m{i}"]) / row.stores / _SCALE for i in range(MONTHS)]

    order = sorted(found, key=lambda row: (-row.stores, row.lowest))
    ids = F.create_map(*(F.lit(v) for n, row in enumerate(order, 1) for v in (row.place, n)))
    means = F.create_map(*(v for row in order for v in (F.lit(row.place), F.array(*map(F.lit, centres[row.place].tolist())))))
    place = F.when(F.col("profile").isNotNull(), _nearest(centres))
    squares = F.zip_with("profile", means[F.col("place")], lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, v: total + v)).alias("distance")
    return stores.withColumn("place", place).select("store_nbr", ids[F.col("place")].alias("group_id"), distance, "profile")


def _nearest(centres: np.ndarray) -> Column:
    """The place of the centre nearest to ``profile``, the first of equal ones."""

    def squared(centre: np.ndarray) -> Column:
        parts = [(F.col("profile")[i] - F.lit(float(v))) * (F.col("profile")[i] - F.lit(float(v))) for i, v in enumerate(centre)]
        return sum(parts[1:], parts[0])

    return F.array_min(F.array(*(F.struct(squared(c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres))))["i"]


def fit_centres(points: np.ndarray, weights: np.ndarray, groups: int) -> np.ndarray:
    """Group means with the least weighted squared distances found from ``STARTS``
    starts; each start draws far points more often."""
    groups = min(groups, len(points))
    rng = np.random.default_rng(0)
    best, least = points[:groups], np.inf
    for _ in range(STARTS):
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < groups:
            far = weights * _squares(points, centres).min(axis=1)
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        place = None
        while True:
            squares = _squares(points, centres)
            nearest = squares.argmin(axis=1)
            if place is not None and np.array_equal(nearest, place):
                break
            place = nearest
            held = np.zeros((groups, len(points)))
            held[place, np.arange(len(points))] = weights
            size = held.sum(axis=1, keepdims=True)
            centres = np.where(size > 0, held @ points / np.maximum(size, 1), centres)
        cost = float(weights @ squares.min(axis=1))
        if cost < least:
            best, least = centres, cost
    return best


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)

"""Stores with one yearly pattern share a group, whatever the order of their lines."""

import datetime
import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from builders import sale, write_extracts
from shelfwise.plans.jobs import store_season_groups
from shelfwise.plans.season_groups import fit_centres


def _squared(points, place):
    return sum(((points[place == g] - points[place == g].mean(axis=0)) ** 2).sum() for g in set(place))


@pytest.mark.parametrize("seed", range(5))
def test_no_grouping_is_much_better(seed):
    points = np.random.default_rng(seed).normal(1, 0.2, (8, 12))
    centres = fit_centres(points, np.ones(8), 3)
    place = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    least = min(_squared(points, np.array(p)) for p in itertools.product(range(3), repeat=8))
    assert _squared(points, place) <= 1.05 * least


def test_planted_groups_are_recovered(spark, scratch):
    # Six patterns: each store's sales peak in one month; the last two peaks are close in height and month.
    peaks = {store: (1, 1, 1, 4, 4, 6, 8, 8, 11)[store - 1] for store in range(1, 10)}
    sales = []
    for store, peak in peaks.items():
        for month in range(1, 13):
            sold = (50.0 if month == peak else 10.0) * store
            sales.append(sale(len(sales), datetime.date(2015, month, 3).isoformat(), store, "A", sold))
    sales.append(sale(len(sales), "2015-01-01", 10, "A", 5.0))  # Never sold for a whole year.
    source = write_extracts(spark, scratch, sales=sales)
    rows = {r.store_nbr: r for r in store_season_groups(spark, source).collect()}
    assert [rows[s].group_id for s in range(1, 11)] == [1, 1, 1, 2, 2, 4, 3, 3, 5, None]
    assert all(rows[s].distance == pytest.approx(0, abs=1e-9) for s in peaks) and rows[10].profile is None
    assert rows[1].profile == pytest.approx([50 / (160 / 12)] + [10 / (160 / 12)] * 11)
    again = write_extracts(spark, f"{scratch}/again", sales=sales[::-1])
    assert {r.store_nbr: r.group_id for r in store_season_groups(spark, again).collect()} == {s: r.group_id for s, r in rows.items()}
    # Fewer patterns than groups, and none.
    few = write_extracts(spark, f"{scratch}/few", sales=[s for s in sales if s[2] in (1, 2, 4)])
    assert {r.store_nbr: r.group_id for r in store_season_groups(spark, few).collect()} == {1: 1, 2: 1, 4: 2}
    one = write_extracts(spark, f"{scratch}/one", sales=sales[-1:])
    assert [tuple(r) for r in store_season_groups(spark, one).collect()] == [(10, None, None, None)]


def test_no_store_is_nearer_to_another_group(spark, data_dir):
    rows = [r for r in store_season_groups(spark, os.path.join(data_dir, "sf0.1")).collect() if r.profile]
    groups = defaultdict(list)
    for r in rows:
        groups[r.group_id].append(r.profile)
    means = {g: np.mean(p, axis=0) for g, p in groups.items()}
    assert sorted(groups) == [1, 2, 3, 4, 5]
    sizes = Counter(r.group_id for r in rows)
    assert [sizes[g] for g in sorted(sizes)] == sorted(sizes.values(), reverse=True)
    for r in rows:
        distances = {g: np.linalg.norm(np.array(r.profile) - m) for g, m in means.items()}
        assert r.distance == pytest.approx(distances[r.group_id], abs=1e-9) and r.distance <= min(distances.values()) + 1e-9

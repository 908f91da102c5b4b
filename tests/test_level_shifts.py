"""Runs of steady weeks are the best split, and planted shifts are found."""

import math
import os
from collections import defaultdict
from statistics import fmean, median

import numpy as np
import pytest

from builders import day, sale, write_extracts
from shelfwise.plans.jobs import level_shifts
from shelfwise.plans.level_shifts import steady_runs


def _cost(x, starts):
    steps = [abs(a - b) for a, b in zip(x, x[1:])]
    price = 4 * max(0.001, (median(steps) / 0.954) ** 2) * math.log(len(x))
    runs = [x[a:b] for a, b in zip(starts, [*starts[1:], len(x)])]
    return sum(sum((v - fmean(run)) ** 2 for v in run) + price for run in runs)


def _splits(n, start=0):
    """All ways to split what follows ``start`` into runs of at least 8."""
    yield [start]
    for cut in range(start + 8, n - 7):
        for rest in _splits(n, cut):
            yield [start, *rest]


@pytest.mark.parametrize("seed", range(12))
def test_no_other_split_is_better(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(16, 38))
    x = rng.normal(0, 0.1, n) + np.repeat(rng.normal(0, 0.4, 4), 10)[:n]
    best = min(_splits(n), key=lambda starts: (round(_cost(list(x), starts), 9), len(starts)))
    assert steady_runs(x) == best
    assert steady_runs(x[:15]) == [0] and steady_runs(np.zeros(n)) == [0]


def test_a_lasting_shift_is_found(spark, scratch):
    # Three stores; the first sells three times as much of one family from week 21 on.
    def sold(n, store, family):
        return 30.0 if (store, family) == (1, "A") and n > 140 else 10.0 + n % 7

    lines = [(n, s, f) for n in range(1, 281) for s in (1, 2, 3) for f in "AB"]
    sales = [sale(i, day(n), s, f, sold(n, s, f)) for i, (n, s, f) in enumerate(lines)]
    found = defaultdict(list)
    for r in level_shifts(spark, write_extracts(spark, scratch, sales=sales)).collect():
        found[r.store_nbr, r.family].append(r)
    assert [len(found[key]) for key in sorted(found)] == [2, 1, 2, 1, 2, 1]
    first, second = sorted(found[1, "A"], key=lambda r: r.from_week)
    assert (first.from_week.isoformat(), first.to_week.isoformat(), first.weeks) == (day(1), day(134), 20)
    assert (second.from_week.isoformat(), second.weeks, first.change_pct) == (day(141), 20, None)
    assert first.level == pytest.approx(1) and second.level == pytest.approx(30 / ((30 + 26) / 3))
    assert second.change_pct == pytest.approx((second.level / first.level - 1) * 100)
    assert level_shifts(spark, write_extracts(spark, f"{scratch}/none")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_levels_equal_those_of_sql(spark, data_dir, folder):
    import duckdb

    source = os.path.join(data_dir, folder)
    series = duckdb.connect().execute(
        f"""WITH line AS (SELECT DISTINCT ON (id) store_nbr, upper(trim(family, ' ')) AS family, CAST(date AS DATE) AS date, sales
            FROM read_parquet('{source}/store_sales.parquet')),
        week AS (SELECT store_nbr, family, date_trunc('week', date)::DATE AS week, sum(sales) AS sold, count(DISTINCT date) AS days
            FROM line WHERE sales IS NOT NULL AND NOT isnan(sales) GROUP BY ALL),
        level AS (SELECT *, sold / days AS own, sum(sold) OVER w / sum(days) OVER w AS usual FROM week WINDOW w AS (PARTITION BY family, week))
        SELECT store_nbr, family, list(week ORDER BY week), list(ln(own / usual) ORDER BY week) FROM level WHERE own > 0 AND usual > 0 GROUP BY ALL"""
    ).fetchall()
    expected = {}
    for store, family, weeks, x in series:
        starts = steady_runs(np.array(x))
        for a, b in zip(starts, [*starts[1:], len(x)]):
            expected[store, family, weeks[a]] = (weeks[b - 1], b - a, pytest.approx(math.exp(fmean(x[a:b]))))
    found = {(r.store_nbr, r.family, r.from_week): (r.to_week, r.weeks, r.level) for r in level_shifts(spark, source).collect()}
    assert len(found) > 100 and found == expected

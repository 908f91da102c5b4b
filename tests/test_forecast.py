"""The forecast beats a plain mean on known days and never fails to name a figure."""

import math
import os
from collections import defaultdict

import pytest

from builders import day, sale, write_extracts
from shelfwise.plans.jobs import sales_forecast


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_is_at_most_that_of_the_recent_mean(spark, data_dir, folder):
    import duckdb

    source = os.path.join(data_dir, folder)
    con = duckdb.connect()
    sums = con.execute(
        f"""SELECT store_nbr, upper(trim(family, ' ')) AS family, CAST(date AS DATE) AS date, sum(sales)
        FROM (SELECT DISTINCT ON (id) * FROM read_parquet('{source}/store_sales.parquet')) WHERE sales IS NOT NULL AND NOT isnan(sales)
        GROUP BY ALL ORDER BY date"""
    ).fetchall()
    rows = sales_forecast(spark, source).collect()
    assert all(math.isfinite(r.predicted_sales) and r.predicted_sales >= 0 for r in rows)
    keys = {(r.period, r.date, r.store_nbr, r.family) for r in rows}
    assert len(keys) == len(rows) and len({r.date for r in rows}) == 32
    start = min(r.date for r in rows)
    before, actual = defaultdict(list), {}
    for store, family, date, sold in sums:
        if date < start:
            before[store, family].append((date, sold))
        actual[store, family, date] = sold
    year = {pair for pair, sold in before.items() if (start - sold[-1][0]).days <= 365}
    assert {(r.store_nbr, r.family) for r in rows if r.period == "holdout"} == year
    ours = plain = 0.0
    for r in rows:
        if r.period == "holdout" and r.actual_sales is not None:
            assert r.actual_sales == pytest.approx(actual[r.store_nbr, r.family, r.date])
            recent = [sold for _, sold in before[r.store_nbr, r.family][-28:]]
            ours += abs(r.predicted_sales - r.actual_sales)
            plain += abs(sum(recent) / len(recent) - r.actual_sales)
    assert 0 < ours <= 0.985 * plain


def test_a_weekly_pattern_is_carried_on(spark, scratch):
    # Sixty days at 10, and 30 on each seventh.
    sales = [sale(i, day(i), 1, "a ", 30.0 if i % 7 == 0 else 10.0) for i in range(1, 61)]
    source = write_extracts(spark, scratch, sales=sales)
    found = {r.date.isoformat(): r.predicted_sales for r in sales_forecast(spark, source).collect() if r.period == "future"}
    assert sorted(found) == [day(i) for i in range(61, 77)]
    assert found[day(63)] > 2 * found[day(64)] and 8 < found[day(64)] < 14
    assert sales_forecast(spark, write_extracts(spark, f"{scratch}/none")).count() == 0

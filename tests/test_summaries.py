"""Stored daily summaries answer periods within their stated errors."""

import os

import numpy as np
import pandas as pd
import pytest
from shelfwise.plans import summaries
from shelfwise.plans.jobs import sales_period_summaries


def _plain_lines(source: str) -> pd.DataFrame:
    lines = pd.read_parquet(f"{source}/store_sales.parquet").drop_duplicates("id").dropna(subset=["sales"])
    return lines.assign(family=lines.family.str.strip(" ").str.upper())


def test_periods_are_answered_within_the_stated_errors(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    lines = _plain_lines(source)
    rows = sales_period_summaries(spark, source).collect()
    assert len({(r.period, r.family) for r in rows}) == len(rows)
    found = 0
    for period, of_period in [("all", lines), *lines.groupby(lines.date.str[:4]), *lines.groupby(lines.date.str[:7])]:
        mine = {r.family: r for r in rows if r.period == period}
        groups = [(None, of_period), *of_period.groupby("family")]
        assert set(mine) == {family for family, _ in groups}
        for family, group in groups:
            r, sales = mine[family], np.sort(group.sales.to_numpy())
            assert r.lines == len(group) and r.total_sales == pytest.approx(group.sales.sum())
            assert abs(r.stores - group.store_nbr.nunique()) <= 0.05 * group.store_nbr.nunique()
            for value, q in ((r.median_sales, 0.5), (r.p95_sales, 0.95)):
                assert np.searchsorted(sales, value, "left") / len(sales) <= q + 0.01
                assert np.searchsorted(sales, value, "right") / len(sales) >= q - 0.01
            found += 1
    assert found == len(rows)

"""Duplicates and exact quartiles on tables that strain them."""

import numpy as np
import pandas as pd
import pytest

from shelfwise.operators import profiling


def test_nulls_in_different_columns_are_no_duplicates(spark):
    rows = [(None, 5, "a"), (5, None, "a"), (None, 5, "a"), (None, None, None), (None, None, ""), (7, 7, "b")]
    df = spark.createDataFrame(rows, "a int, b int, `c.d` string")
    found = profiling.profile(df, "raw", "t", None).first()
    assert (found.row_count, found.duplicate_rows) == (6, 2)
    assert found.null_counts == {"a": 4, "b": 3, "c.d": 1}
    assert profiling.profile(df.limit(0), "raw", "t", None).first().duplicate_rows == 0


def test_quartiles_are_exact(spark):
    rng = np.random.default_rng(3)
    n = 150_003
    table = pd.DataFrame(
        {
            "normal": rng.normal(0, 1e5, n),
            "few": rng.integers(0, 4, n),
            "mostly_one": np.where(rng.random(n) < 0.4995, 7.0, rng.normal(7, 1, n)),
            "edge": np.repeat([1.0, 2.0, 3.0], n // 3),
            "line": np.arange(n),
        }
    )
    df = spark.createDataFrame(table).repartition(7)
    found = {r.column_name: (r.q25, r["median"], r.q75) for r in profiling.describe_columns(df, "t").collect()}
    for name, values in table.items():
        assert found[name] == pytest.approx(tuple(np.quantile(values, profiling.QUARTILES)), rel=1e-12), name

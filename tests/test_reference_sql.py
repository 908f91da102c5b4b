"""Every query with a plain-SQL statement of its result gives the same rows
as that statement run in DuckDB, on the regular tables and on the odd ones
(nulls, repeated rows, repeated keys)."""

import os

import pytest

from compare import diff_rows, duck_rows
from shelfwise.plans import jobs
from shelfwise.plans.reference_sql import available, reference_sql

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    src = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, src)
    got = [tuple(r) for r in df.collect()]
    cols, expected = duck_rows(reference_sql(name), src)
    assert diff_rows(df.columns, got, cols, expected) == []

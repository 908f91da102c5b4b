"""Properties: numbering against a brute-force sort, results that do not
depend on partitioning, rounding against Python's decimal arithmetic."""

import decimal
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.operators.ranking import dense_rank_by, top_and_bottom, with_row_index
from shelfwise.plans import analyses
from shelfwise.plans.wide import wide_from_source


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 5), st.integers(0, 10**6)), min_size=0, max_size=60, unique_by=lambda t: t[1]))
def test_row_index_matches_sorted_positions(spark, values):
    df = spark.createDataFrame(values, "k int, u long").repartition(5)
    got = {(r.k, r.u): r.i for r in with_row_index(df, [F.desc("k"), F.asc("u")], "i").collect()}
    expected = sorted(values, key=lambda t: (-t[0], t[1]))
    assert got == {t: i for i, t in enumerate(expected)}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.one_of(st.none(), st.integers(-3, 3))), min_size=1, max_size=40, unique_by=lambda t: t[0]))
def test_top_and_bottom_brute_force(spark, values):
    df = spark.createDataFrame(values, "key int, m int").repartition(3)
    got = {(r.side, r.rank): (r.key, r.m) for r in top_and_bottom(df, "m", "key", 3).collect()}
    present = [v for v in values if v[1] is not None]
    top = sorted(present, key=lambda t: (-t[1], t[0]))[:3]
    bottom = sorted(present, key=lambda t: (t[1], t[0]))[:3]
    expected = {("top", i + 1): v for i, v in enumerate(top)}
    expected.update({("bottom", i + 1): v for i, v in enumerate(bottom)})
    assert got == expected


def test_dense_rank_has_no_gaps(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(200)], "m int, key int").repartition(9)
    ranks = sorted(r["rank"] for r in dense_rank_by(df, [F.desc("m"), F.asc("key")]).collect())
    assert ranks == list(range(1, 201))


@settings(max_examples=40, deadline=None)
@given(st.decimals(min_value=-10000, max_value=10000, places=3, allow_nan=False))
def test_r2_matches_half_away_from_zero(spark, value):
    from shelfwise.functions.numeric import r2

    x = float(value)
    got = spark.range(1).select(r2(F.lit(x))).first()[0]
    scaled = decimal.Decimal(repr(x * 100)).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)
    assert got == float(scaled) / 100


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    wide = wide_from_source(spark, src)
    a = sorted(tuple(r) for r in analyses.family_sales_totals(wide).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in analyses.family_sales_totals(wide_from_source(spark, src).repartition(7)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_consolidation_keeps_rows_and_total_without_repeats(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    from shelfwise.plans import jobs

    audit = {r.check_name: r.rows for r in jobs.join_coverage_audit(spark, src).collect()}
    bal = jobs.consolidation_balance_check(spark, src).first()
    assert bal.extra_rows == audit["extra_from_store_repeats"] + audit["extra_from_store_day_repeats"]


def test_approximate_quartiles_are_column_values_near_the_exact_rank(spark, data_dir):
    import bisect

    from shelfwise.operators.profiling import describe_columns
    from shelfwise.sources.extracts import read_extract

    raw = read_extract(spark, os.path.join(data_dir, "sf0.01"), "store_sales")
    approx = {r.column_name: r for r in describe_columns(raw, "store_sales", exact=False).collect()}
    for col in ("id", "store_nbr", "sales", "onpromotion"):
        values = sorted(float(r[0]) for r in raw.select(col).collect() if r[0] is not None)
        n = len(values)
        for p, got in ((0.25, approx[col].q25), (0.5, approx[col].median), (0.75, approx[col].q75)):
            assert got in set(values)
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got) - 1
            target = p * (n - 1)
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n


def test_summaries_of_unusual_numbers(spark):
    from shelfwise.operators.profiling import describe_columns

    values = [1e-19, -2.5e-7, 1e21, 1.25e7, 0.5]
    df = spark.createDataFrame([(v, float(i % 2), None) for i, v in enumerate(values)], "a double, b double, c double")
    found = {r.column_name: r for r in describe_columns(df, "t").collect()}
    assert (found["a"].min, found["a"].max) == ("-0.00000025", "1000000000000000000000.0")
    assert (found["a"].q25, found["a"].median, found["a"].q75) == (1e-19, 0.5, 1.25e7)
    assert (found["b"].q25, found["b"].median, found["b"].q75) == (0.0, 0.0, 1.0)
    assert found["c"].median is None
    assert describe_columns(df.where("a = 12500000 or a = 1e-19"), "t").where("column_name = 'a'").first().max == "12500000.0"
    assert describe_columns(df.where("a = 1e-19"), "t").first().min == "0.0000000000000000001"

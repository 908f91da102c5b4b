"""Hand-worked cases for the rules that are easy to get wrong."""

import math

import pytest
from pyspark.sql import functions as F

from builders import day, holiday, sale, write_extracts
from shelfwise.operators.consolidation import deal_with_transactions
from shelfwise.plans import analyses, jobs
from shelfwise.plans.wide import clean_tables_from_source, wide_from_source


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_oil_forward_fill_uses_sales_dates_only(spark, scratch):
    # Oil: d2 = 10, d3 = 20; sales on d1, d2, d4.  d3 has no sales, so its
    # quote never reaches d4 (an as-of join on the oil calendar would).
    src = write_extracts(
        spark, scratch,
        sales=[sale(1, day(1)), sale(2, day(2)), sale(3, day(4))],
        stores=[(1, "C", "S", "A", 1)],
        oil=[(day(2), 10.0), (day(3), 20.0)],
    )
    w = wide_from_source(spark, src).orderBy("date")
    assert [r.oil_price for r in w.collect()] == [None, 10.0, 10.0]


def test_median_then_carry_forward(spark, scratch):
    # Oil: d1 = 10, d2 = null, d4 = 30 -> median 20 fills d2; d3 and d5 carry.
    src = write_extracts(
        spark, scratch,
        sales=[sale(i, day(i)) for i in range(1, 6)],
        oil=[(day(1), 10.0), (day(2), None), (day(4), 30.0)],
    )
    w = wide_from_source(spark, src).orderBy("date")
    assert [r.oil_price for r in w.collect()] == [10.0, 20.0, 20.0, 30.0, 30.0]


def test_first_listed_event_wins(spark, scratch):
    src = write_extracts(
        spark, scratch,
        sales=[sale(1, day(1))],
        holidays=[
            holiday(day(1), locale="Local", name="Town", desc="fair"),
            holiday(day(1), locale="National", desc="national day"),
        ],
    )
    per_date = jobs.holiday_per_date(spark, src).collect()
    assert [(r.locale, r.seq, r.events, r.national) for r in per_date] == [("Local", 0, 2, False)]
    w = wide_from_source(spark, src).collect()
    assert w[0].description == "fair"


def test_national_flag_rule(spark, scratch):
    src = write_extracts(
        spark, scratch,
        sales=[sale(i, day(i)) for i in range(1, 6)],
        holidays=[
            holiday(day(1)),
            holiday(day(2), type_="Event"),
            holiday(day(3), transferred=True),
            holiday(day(4), type_="Work Day"),
        ],
    )
    fd = analyses.family_day_totals(wide_from_source(spark, src)).orderBy("date")
    assert [r.national for r in fd.collect()] == [True, True, False, False, False]


def test_duplicate_rows_count_originals(spark):
    from shelfwise.operators.profiling import duplicate_rows

    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "x string")
    assert df.select(duplicate_rows(df)).first()[0] == 3


def test_ticket_grains(spark, scratch):
    # One store-day, three families selling 10, 20, 30; 6 receipts.
    src = write_extracts(
        spark, scratch,
        sales=[sale(1, day(1), family="A", sales=10.0), sale(2, day(1), family="B", sales=20.0),
               sale(3, day(1), family="C", sales=30.0)],
        stores=[(1, "C", "S", "A", 1)],
        transactions=[(day(1), 1, 6)],
    )
    t = jobs.store_ticket_table(spark, src).first()
    assert (t.row_ticket, t.store_day_ticket) == (3.33, 10.0)
    assert (t.row_transactions, t.store_day_transactions) == (18, 6)


def test_zero_baseline_gives_null_uplift_and_no_rank(spark, scratch):
    src = write_extracts(
        spark, scratch,
        sales=[sale(1, day(1), family="Z", sales=0.0, promo=0), sale(2, day(2), family="Z", sales=5.0, promo=2),
               sale(3, day(1), family="Y", sales=2.0, promo=0), sale(4, day(2), family="Y", sales=3.0, promo=1)],
    )
    means = {r.family: r for r in jobs.family_promotion_means(spark, src).collect()}
    assert means["Z"].uplift_pct is None
    assert means["Y"].uplift_pct == 50.0
    ranked = jobs.promotion_uplift(spark, src).collect()
    assert [r.family for r in ranked] == ["Y"]


def test_constant_oil_gives_null_correlation(spark, scratch):
    src = write_extracts(
        spark, scratch,
        sales=[sale(i, f"2015-{m:02d}-10", sales=float(m)) for i, m in enumerate(range(1, 7))],
        oil=[(f"2015-{m:02d}-10", 50.0) for m in range(1, 7)],
    )
    assert jobs.oil_sales_correlation(spark, src).first().pearson_r is None


def test_equal_families_share_and_order(spark, scratch):
    src = write_extracts(
        spark, scratch,
        sales=[sale(1, day(1), family="C"), sale(2, day(1), family="A"), sale(3, day(1), family="B")],
    )
    out = rows(jobs.family_share(spark, src).orderBy("rank"), "rank", "family", "pct", "top_pct")
    assert out == [(1, "A", 33.33, 99.99), (2, "B", 33.33, 99.99), (3, "C", 33.33, 99.99)]


def test_holiday_window_counts_each_date_once(spark, scratch):
    src = write_extracts(
        spark, scratch,
        sales=[sale(i, day(i)) for i in range(1, 13)],
        holidays=[holiday(day(5)), holiday(day(7))],
    )
    dates = jobs.holiday_window_dates(spark, src).orderBy("date").collect()
    assert [r.date.isoformat() for r in dates] == [day(i) for i in range(2, 11)]
    near = {r.date.isoformat(): r.holidays_near for r in dates}
    assert near[day(6)] == 2 and near[day(2)] == 1


def test_uplift_uses_rounded_family_means(spark, scratch):
    # Promoted mean 1.664 -> 1.66, unpromoted 0.114 -> 0.11.
    src = write_extracts(
        spark, scratch,
        sales=[sale(1, day(1), sales=1.664, promo=1), sale(2, day(2), sales=0.114, promo=0)],
    )
    r = jobs.promotion_uplift(spark, src).first()
    assert r.uplift_pct == 1409.09
    assert r.overall_uplift_pct == 1359.65


def test_planted_lag_is_found(spark, scratch):
    prices = [50 + ((7 * m) % 11) * 1.5 + m * 0.25 for m in range(30)]
    months = [f"{2014 + (m // 12)}-{m % 12 + 1:02d}" for m in range(30)]
    # Sales of month t equal the oil price two months earlier.
    sales = [sale(i, f"{months[i]}-15", sales=prices[i - 2] if i >= 2 else 1.0) for i in range(30)]
    oil = [(f"{months[i]}-15", prices[i]) for i in range(30)]
    src = write_extracts(spark, scratch, sales=sales, oil=oil)
    best = jobs.oil_sales_best_lag(spark, src).first()
    assert (best.lag_months, best.pearson_r) == (2, 1.0)


def test_city_only_in_later_period_is_left_out(spark, scratch):
    src = write_extracts(
        spark, scratch,
        sales=[sale(1, "2014-07-01", store=1), sale(2, "2015-07-01", store=1, sales=2.0),
               sale(3, "2015-07-01", store=2)],
        stores=[(1, "Old", "S", "A", 1), (2, "New", "S", "A", 1)],
    )
    out = rows(jobs.city_period_change(spark, src), "rank", "city", "change_pct")
    assert out == [(1, "Old", 100.0)]


def test_bad_date_fails(spark, scratch):
    src = write_extracts(spark, scratch, sales=[sale(1, "2013-02-30")])
    with pytest.raises(Exception, match="2013-02-30"):
        jobs.clean_sales(spark, src)


def test_unpadded_date_fails(spark, scratch):
    src = write_extracts(spark, scratch, sales=[sale(1, "2013-1-5")])
    with pytest.raises(Exception):
        wide_from_source(spark, src).collect()


def test_missing_column_fails(spark, scratch):
    from shelfwise.operators.cleaning import MissingColumnError, clean_table

    raw = spark.createDataFrame([(1, "A")], "store_nbr bigint, city string")
    with pytest.raises(MissingColumnError):
        clean_table(raw, "stores")


def test_reordered_columns_fail_schema_check(spark, scratch):
    from shelfwise.sources.extracts import SchemaMismatchError, read_extract

    spark.createDataFrame([("2015-01-01", 1.0)], "date string, dcoilwtico double").select(
        "dcoilwtico", "date"
    ).write.parquet(f"{scratch}/oil_prices.parquet")
    with pytest.raises(SchemaMismatchError, match="wrong_position"):
        read_extract(spark, scratch, "oil_prices")


def test_repeated_store_doubles_rows(spark, scratch):
    src = write_extracts(
        spark, scratch,
        sales=[sale(1, day(1), sales=5.0), sale(2, day(2), sales=7.0)],
        stores=[(1, "C", "S", "A", 1), (1, "C", "S", "A", 1)],
    )
    bal = jobs.consolidation_balance_check(spark, src).first()
    assert (bal.sales_rows, bal.wide_rows, bal.extra_rows, bal.balanced) == (2, 4, 2, False)
    assert bal.wide_total == 24.0


def test_rounding_is_half_away_from_zero(spark):
    from shelfwise.functions.numeric import r2

    df = spark.createDataFrame([(0.125,), (-0.125,), (2.5,), (-0.001,)], "x double")
    got = [r[0] for r in df.select(r2("x")).collect()]
    assert got == [0.13, -0.13, 2.5, 0.0]
    assert all(math.copysign(1, v) == 1 for v in got[-1:])


def test_nulls_and_empty_groups(spark, scratch):
    src = write_extracts(
        spark, scratch,
        sales=[sale(1, day(1), sales=None, promo=None), sale(2, day(1), family="B", sales=4.0)],
    )
    totals = {r.family: r.total_sales for r in jobs.family_sales_totals(spark, src).collect()}
    assert totals == {"A": 0.0, "B": 4.0}
    cmp_ = jobs.promotion_comparison(spark, src).first()
    assert (cmp_.promo_avg, cmp_.no_promo_avg) == (None, 4.0)


def test_fine_digits_are_not_lost(spark, scratch):
    src = write_extracts(spark, scratch, sales=[sale(i, day(1 + i % 3), family="A", sales=0.0000004) for i in range(10)])
    total = jobs.family_sales_totals(spark, src).first()
    assert total.total_sales == pytest.approx(0.000004, rel=1e-9) and total.pct == 100.0
    check = jobs.consolidation_balance_check(spark, src).first()
    assert check.balanced and check.sales_total == pytest.approx(0.000004, rel=1e-9)


def test_values_that_are_no_numbers_do_not_fail_a_total(spark, scratch):
    sales = [sale(1, day(1), family="A", sales=math.nan), sale(2, day(1), family="B", sales=2.5), sale(3, day(1), family="C", sales=1e15)]
    src = write_extracts(spark, scratch, sales=sales)
    totals = {r.family: r.total_sales for r in jobs.family_sales_totals(spark, src).collect()}
    assert math.isnan(totals["A"]) and totals["B"] == 2.5 and totals["C"] == 1e15
    assert jobs.store_sales_totals(spark, src).count() == 1


def test_stored_wide_table_is_the_plain_join(spark, scratch):
    # Store-days that repeat, are missing or have no count, and a line without a store.
    lines = [sale(i, day(1 + i % 40), store=1 + i % 3, family=f"F{i % 4}") for i in range(120)]
    receipts = [(day(d), s, None if d == 5 else 10 * d + s) for d in range(1, 30) for s in (1, 2)] + [(day(3), 1, 7), (day(3), 1, 7)]
    unknown = (500, day(2), None, "F1", 1.0, 0)
    src = write_extracts(spark, f"{scratch}/dealt", sales=[*lines, unknown], stores=[(1, "Q", "P", "A", 1), (1, "Q", "P", "A", 1)], transactions=[*receipts, (day(2), None, 9)])
    stored, plain = jobs.consolidate_wide(spark, src), wide_from_source(spark, src)
    assert stored.columns == plain.columns and stored.count() > 121
    assert stored.exceptAll(plain).count() == plain.exceptAll(stored).count() == 0
    # One shuffle deals the sales; a join by store-day would take another.
    clean = clean_tables_from_source(spark, src)
    dealt = deal_with_transactions(clean["store_sales"], clean["daily_transactions"], "month", F.trunc("date", "month"))
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1

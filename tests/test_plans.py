"""Plan checks: the analyses run without Python UDFs, windows over the
fact are never unpartitioned, and date filters reach the Parquet scan."""

import os
import re

import pytest

from builders import day, sale, write_extracts
from shelfwise.plans import analyses, jobs, level_shifts
from shelfwise.plans.wide import wide_from_source


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_analyses(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    for name in ("family_share", "holiday_window_sales", "oil_sales_best_lag", "store_ticket_table"):
        text = plan_text(getattr(jobs, name)(spark, src))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_date_filter_reaches_parquet_scan(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    wide_from_source(spark, src).write.parquet(f"{scratch}/wide")
    wide = spark.read.parquet(f"{scratch}/wide")
    df = analyses.city_period_means(wide)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in text and "GreaterThanOrEqual(date," in text


def test_forward_fill_window_is_over_dates_not_rows(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    plan = wide_from_source(spark, src)._jdf.queryExecution().optimizedPlan().toString()
    # The only unpartitioned window orders the distinct sales dates.
    assert plan.count("Window [last(") == 1
    assert "Aggregate [date#" in plan


@pytest.mark.parametrize("name", ["chain_daily_totals", "family_share", "store_ranking", "wide_null_audit", "join_coverage_audit"])
def test_store_days_are_not_broadcast(spark, scratch, name):
    # Their number grows with the sales, however small the files look.
    src = write_extracts(spark, scratch, sales=[sale(1, day(1))], stores=[(1, "X", "S", "A", 1)], transactions=[(day(1), 1, 5)])
    joins = [line for line in plan_text(getattr(jobs, name)(spark, src)).splitlines() if re.search(r"Join \[date#\d+, store_nbr#", line)]
    assert joins and not any("BroadcastHashJoin" in line for line in joins)


@pytest.mark.parametrize("analysis", [level_shifts.level_shifts])
def test_sales_lines_are_read_once(spark, scratch, analysis):
    lines = spark.sql("select 1L as id, date'2015-03-02' as date, 1L as store_nbr, 'A' as family, 2.0D as sales")
    lines.write.parquet(f"{scratch}/lines")
    found = analysis(spark.read.parquet(f"{scratch}/lines"))
    # What the result is made of was summed before, in one pass.
    assert found.inputFiles() and not any(f"{scratch}/lines" in path for path in found.inputFiles())


def test_store_texts_are_joined_after_the_sales_are_shuffled(spark, data_dir):
    plan = wide_from_source(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # The outer join, printed first, comes last.
    stores, store_days = (re.search(rf"Join LeftOuter, \({key}", plan).start() for key in ("store_nbr", r"\(date"))
    assert stores < store_days

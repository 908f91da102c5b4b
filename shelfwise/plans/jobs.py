"""Runnable jobs: each takes a session and the folder holding the five
extracts, and returns its result as a DataFrame.

Jobs that only read compute the wide table as one lazy plan and answer
from it, so Catalyst prunes every column the question does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import in_months
from shelfwise.plans import analyses, curated
from shelfwise.plans.rollups import WideRollups
from shelfwise.plans.wide import wide_from_source
from shelfwise.sources.extracts import read_extract


def _wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return wide_from_source(spark, source_dir)


def _rollups(spark: SparkSession, source_dir: str, shared: bool = False) -> WideRollups:
    """The rollups of the wide table.  ``shared`` stores each rollup once
    for jobs that read it several times (each read is pruned differently,
    so Spark would otherwise recompute the wide table for every read)."""
    return WideRollups(wide_from_source(spark, source_dir), materialize=shared)


def _lag_period(spark: SparkSession, source_dir: str) -> WideRollups:
    """Rollups of the months that the lags are tested on; no other sales are summed.
    The oil price is carried over all sales dates before."""
    months = in_months("date", analyses.LAG_START, analyses.LAG_END)
    return WideRollups(wide_from_source(spark, source_dir).where(months), materialize=True)


def family_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.family_share(_rollups(spark, source_dir))


def store_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.store_ranking(_rollups(spark, source_dir))


def geo_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.geo_leaders(_rollups(spark, source_dir))


def annual_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.annual_growth(_rollups(spark, source_dir))


def holiday_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.holiday_impact(_rollups(spark, source_dir))


def holiday_window_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.holiday_window_sales(_rollups(spark, source_dir, shared=True))


def holiday_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.holiday_sensitivity(_rollups(spark, source_dir))


def promotion_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.promotion_comparison(_rollups(spark, source_dir))


def promotion_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.promotion_uplift(_rollups(spark, source_dir))


def oil_sales_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.oil_sales_correlation(_rollups(spark, source_dir))


def oil_sales_best_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.oil_sales_best_lag(_lag_period(spark, source_dir))


def oil_lag_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.oil_lag_correlations(_lag_period(spark, source_dir))


def monthly_sales_oil_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.monthly_sales_oil_series(_rollups(spark, source_dir))


def city_period_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.city_period_change(_rollups(spark, source_dir))


def city_period_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.city_period_means(_rollups(spark, source_dir))


def transactions_sales_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.transactions_sales_correlation(_rollups(spark, source_dir), grain="row")


def transactions_sales_correlation_store_day(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    return analyses.transactions_sales_correlation(
        _rollups(spark, source_dir), grain="store_day"
    )


def average_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.average_ticket(_rollups(spark, source_dir), grain="row")


def average_ticket_store_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.average_ticket(_rollups(spark, source_dir), grain="store_day")


def store_ticket_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.store_ticket_table(_rollups(spark, source_dir))


def family_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.family_sales_totals(_rollups(spark, source_dir))


def store_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.store_sales_totals(_rollups(spark, source_dir))


def geo_mean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.geo_mean_sales(_rollups(spark, source_dir))


def family_day_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.family_day_totals(_rollups(spark, source_dir))


def chain_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.chain_daily_totals(_rollups(spark, source_dir))


def store_month_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.store_month_totals(_rollups(spark, source_dir))


def family_holiday_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.family_holiday_means(_rollups(spark, source_dir))


def family_promotion_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.family_promotion_means(_rollups(spark, source_dir))


def holiday_window_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.holiday_window_dates(_rollups(spark, source_dir, shared=True))


# ------------------------------------------------------------ quality checks


def raw_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each extract's columns against its declared schema."""
    from shelfwise.schemas import DATASETS, source_schema
    from shelfwise.sources.extracts import compare_schema, found_schema, locate_extract

    rows = []
    for d in DATASETS:
        path, fmt = locate_extract(spark, source_dir, d)
        for c in compare_schema(found_schema(spark, path, fmt, d), source_schema(d)):
            rows.append((d, c.column_name, c.position, c.expected_type, c.found_type, c.status))
    schema = (
        "dataset string, column_name string, position int, expected_type string, "
        "found_type string, status string"
    )
    return spark.createDataFrame(rows, schema)


def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    from shelfwise.schemas import DATASETS
    from shelfwise.sources.extracts import read_extracts

    return read_extracts(spark, source_dir, DATASETS)


def date_text_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.operators.audits import date_text_check as check

    raw = _raw(spark, source_dir)
    parts = [check(raw[d], d) for d in ("store_sales", "daily_transactions", "oil_prices", "holiday_events")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.operators.audits import key_duplicate_audit as audit

    return audit(_raw(spark, source_dir))


def oil_null_median(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.operators.audits import oil_null_median as report
    from shelfwise.sources.extracts import read_extract

    return report(read_extract(spark, source_dir, "oil_prices"))


def _describe(spark: SparkSession, source_dir: str, exact: bool) -> DataFrame:
    from shelfwise.operators.profiling import describe_tables

    return describe_tables(_raw(spark, source_dir), exact=exact)


def describe_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return _describe(spark, source_dir, exact=True)


def describe_columns_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return _describe(spark, source_dir, exact=False)


def holiday_per_date(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.operators.consolidation import holiday_per_date as per_date
    from shelfwise.plans.wide import clean_from_source

    return per_date(clean_from_source(spark, source_dir, "holiday_events"))


def daily_oil_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.operators.consolidation import daily_oil_filled as filled
    from shelfwise.plans.wide import clean_from_source

    sales = clean_from_source(spark, source_dir, "store_sales")
    return filled(sales.select("date"), clean_from_source(spark, source_dir, "oil_prices"))


def wide_null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.operators.profiling import null_percentages

    return null_percentages(_wide(spark, source_dir))


def join_coverage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.operators.audits import join_coverage_audit as audit
    from shelfwise.plans.wide import clean_tables_from_source

    c = clean_tables_from_source(spark, source_dir)
    return audit(
        c["store_sales"], c["stores"], c["daily_transactions"], c["oil_prices"], c["holiday_events"]
    )


def consolidation_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.operators.audits import consolidation_balance_check as check
    from shelfwise.plans.wide import clean_tables_from_source, wide_from_clean

    c = clean_tables_from_source(spark, source_dir)
    return check(c["store_sales"], wide_from_clean(c))


# ------------------------------------------------------------- stage jobs


def _workspace(spark: SparkSession, label: str):
    from shelfwise.plans.stages import Workspace
    from shelfwise.session import new_run_dir

    return Workspace(new_run_dir(spark, label))


def ingest_raw_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.plans import stages

    return stages.ingest_raw_extracts(spark, source_dir, _workspace(spark, "ingest"))


def _clean_job(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    from shelfwise.plans import stages
    from shelfwise.sources.extracts import read_extract

    ws = _workspace(spark, f"clean-{dataset}")
    raw = read_extract(spark, source_dir, dataset, keep_order=dataset in stages.ORDERED)
    return stages.clean_dataset(spark, raw, dataset, ws)


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_job(spark, source_dir, "store_sales")


def clean_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_job(spark, source_dir, "stores")


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_job(spark, source_dir, "daily_transactions")


def clean_oil(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_job(spark, source_dir, "oil_prices")


def clean_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_job(spark, source_dir, "holiday_events")


def raw_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.plans import stages

    ws = _workspace(spark, "raw-profiles")
    return stages.record_raw_profiles(spark, _raw(spark, source_dir), ws.profiles)


def clean_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.plans import stages
    from shelfwise.plans.wide import clean_tables_from_source

    ws = _workspace(spark, "clean-profiles")
    return stages.record_clean_profiles(
        spark, clean_tables_from_source(spark, source_dir), ws.profiles
    )


def consolidate_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.plans import stages
    from shelfwise.plans.wide import clean_tables_from_source

    ws = _workspace(spark, "consolidate")
    return stages.consolidate_stage(spark, ws, clean_tables_from_source(spark, source_dir))


def analysis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll the wide table up once, answer the fourteen questions from the
    rollups and write them as one JSON report; returns the report document.
    (The flow writes the wide table itself in its consolidation stage.)"""
    from shelfwise.plans.report import run_report

    ws = _workspace(spark, "report")
    return run_report(spark, wide_from_source(spark, source_dir), ws.root)


# ---------------------------------------------------------------- streams


def stream_wide_append(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.session import new_run_dir
    from shelfwise.streaming.sales_stream import wide_append_stream

    run = new_run_dir(spark, "stream-wide")
    return wide_append_stream(spark, source_dir, f"{run}/wide", f"{run}/checkpoint")


def stream_daily_family_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.session import new_run_dir
    from shelfwise.streaming.sales_stream import daily_family_totals_stream

    run = new_run_dir(spark, "stream-family")
    return daily_family_totals_stream(spark, source_dir, f"{run}/totals", f"{run}/checkpoint")


def stream_store_day_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.session import new_run_dir
    from shelfwise.streaming.sales_stream import store_day_totals_stream

    run = new_run_dir(spark, "stream-store-day")
    return store_day_totals_stream(spark, source_dir, f"{run}/totals", f"{run}/checkpoint")


def apply_sales_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table after all daily deliveries, each merged by rewriting only
    the days that it changes."""
    from shelfwise.plans.wide import clean_from_source
    from shelfwise.session import new_run_dir
    from shelfwise.streaming.deliveries import SalesStore, apply_deliveries

    run = new_run_dir(spark, "deliveries")
    store = SalesStore(spark, source_dir, f"{run}/tables")
    store.load(clean_from_source(spark, source_dir, "store_sales"))
    apply_deliveries(store, source_dir, f"{run}/checkpoint")
    return store.wide()


def live_store_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales per store after all deliveries, and the corrections that came too
    late for them."""
    from shelfwise.session import new_run_dir
    from shelfwise.streaming.live_totals import LiveTotals, follow_deliveries

    run = new_run_dir(spark, "live-totals")
    live = LiveTotals(spark, source_dir, f"{run}/tables")
    follow_deliveries(live, source_dir, f"{run}/checkpoint")
    totals = live.totals().select(F.lit("total").alias("kind"), F.lit(None).cast("date").alias("delivery_date"), "*")
    return totals.unionByName(live.corrections().withColumn("kind", F.lit("correction")))


# ---------------------------------------------------------- curated sales


def curated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales line once, with its store's details; usable and rejected
    lines are written apart."""
    lines = curated.curated_lines(*(read_extract(spark, source_dir, name) for name in ("store_sales", "stores")))
    return curated.write_curated(lines, f"{_workspace(spark, 'curated').root}/sales")


def sales_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated.sales_outliers(curated.usable_lines(spark, source_dir))


def monthly_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated.monthly_seasonality(curated.usable_lines(spark, source_dir))


def local_holiday_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    events = read_extract(spark, source_dir, "holiday_events")
    return curated.local_holiday_impact(curated.usable_lines(spark, source_dir), events)


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """All subtotals for the dashboard, written whole as the table's next version."""
    from shelfwise.plans.cube import dashboard_cube as cube
    from shelfwise.plans.wide import clean_from_source
    from shelfwise.sources.tables import read_table, write_table

    lines = curated.tidy_lines(read_extract(spark, source_dir, "store_sales")).where("reject_reason is null")
    stores = curated.listed_stores(read_extract(spark, source_dir, "stores"))
    receipts = clean_from_source(spark, source_dir, "daily_transactions")
    path = f"{_workspace(spark, 'dashboard').root}/cube"
    write_table(cube(lines, stores, receipts, holiday_per_date(spark, source_dir)), path)
    return read_table(spark, path)


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales of each store and family for the coming 16 days, and the same
    for the last 16 known days, to compare."""
    from shelfwise.plans.forecast import sales_forecast as forecast

    return forecast(curated.usable_lines(spark, source_dir), holiday_per_date(spark, source_dir))


def sales_period_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical and high line sales of every month, year and the whole span, from
    stored daily summaries."""
    from shelfwise.plans import summaries

    path = f"{_workspace(spark, 'summaries').root}/days"
    summaries.store_summaries(summaries.day_summaries(curated.usable_lines(spark, source_dir)), path)
    return summaries.period_summaries(summaries.read_summaries(spark, path))


def families_sold_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often any two product families sell in one store on one day."""
    from shelfwise.plans.baskets import families_sold_together as together

    return together(curated.usable_lines(spark, source_dir))


def level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """When a store's sales of a family moved to another level for good."""
    from shelfwise.plans.level_shifts import level_shifts as shifts

    return shifts(curated.usable_lines(spark, source_dir))


def sales_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much promotions, holidays, weekends, the oil price and time each move a
    family's sales."""
    from shelfwise.functions.dates import try_parse_date
    from shelfwise.operators.consolidation import daily_oil_filled as filled
    from shelfwise.plans.drivers import sales_drivers as drivers
    from shelfwise.plans.wide import clean_from_source

    # Unusable lines count as sales dates, too, but one without a date does not.
    dates = read_extract(spark, source_dir, "store_sales").select(try_parse_date("date").alias("date")).where("date is not null")
    oil = filled(dates, clean_from_source(spark, source_dir, "oil_prices"))
    return drivers(curated.usable_lines(spark, source_dir), oil, holiday_per_date(spark, source_dir))


def store_season_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores grouped by the yearly pattern of their sales."""
    from shelfwise.plans.season_groups import store_season_groups as groups

    return groups(curated.usable_lines(spark, source_dir))

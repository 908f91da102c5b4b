"""The business questions over the wide table, and the tables behind them.

Every function takes the wide table, or a :class:`WideRollups` built from
it, and returns a small result DataFrame.  Shared rules:

* sums and means skip null sales; repeated rows count each time;
* ``r2``/``r3`` round halves away from zero; ``pct(a, b)`` is null when
  ``b`` is 0 or null;
* rankings break ties on the ascending key and leave null metrics out;
* where a value is rounded before it is used again is part of each
  definition and is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import in_months, year_month
from shelfwise.functions.numeric import (
    pct_change,
    pearson,
    r2,
    r3,
    safe_ratio,
    units_total,
    units_value,
)
from shelfwise.operators.ranking import dense_rank_by, top_and_bottom, top_k
from shelfwise.plans.rollups import WideRollups, as_rollups

#: Default parameters, the values the report was designed around.
FAMILY_SHARE_K = 3
STORE_RANKING_K = 10
WINDOW_BEFORE = 3
WINDOW_AFTER = 3
SIDE_K = 3
LAG_START = "2015-01"
LAG_END = "2016-12"
MAX_LAG = 6
PERIOD_BEFORE = ("2014-06", "2014-11")
PERIOD_AFTER = ("2015-06", "2015-12")
CITY_K = 5


def _dbl(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _zero() -> Column:
    return F.lit(0).cast("decimal(38,6)")


def _sum0(c: str) -> Column:
    """Exact sum of a rollup column of millionths; 0 when nothing was summed."""
    return F.coalesce(units_total(c), _zero())


def _value0(c: str) -> Column:
    """One rollup row's exact total; 0 when its sales were all null."""
    return F.coalesce(units_value(c), _zero())


def _rest0(c: str | Column) -> Column:
    """The sum of what exact millionths cannot hold; 0 when nothing was."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def _total0(name: str) -> Column:
    """Total of a rollup's ``name`` as a double; 0 when nothing was summed."""
    return _dbl(_sum0(f"{name}_units")) + _rest0(f"{name}_rest")


def _total(name: str) -> Column:
    """The same; null when nothing was summed."""
    return _dbl(units_total(f"{name}_units")) + F.sum(f"{name}_rest")


def _day_rest() -> Column:
    return F.coalesce("sales_rest", F.lit(0.0))


def _mean(sum_col: str | Column, count_col: str | Column) -> Column:
    return safe_ratio(sum_col, count_col)


def _side_output(df: DataFrame, key: str, metric: str, k: int) -> DataFrame:
    return top_and_bottom(df, metric, key, k).select(
        "side", "rank", key, metric
    )


# ---------------------------------------------------------------- families


def family_totals(src: DataFrame | WideRollups) -> DataFrame:
    """Per family: exact sales total (0 if all null) and wide rows."""
    fd = as_rollups(src).family_day
    return fd.groupBy("family").agg(
        _sum0("sales_units").alias("_total_dec"), _rest0("sales_rest").alias("_rest"), F.sum("rows").alias("rows")
    )


def family_sales_totals(src: DataFrame | WideRollups) -> DataFrame:
    """Every family with its total, share of all sales (two decimals), rows
    and rank (1 = highest total, ties by family)."""
    totals = family_totals(src)
    # One row per family: the grand total is a window over those rows.
    grand = _dbl(F.sum("_total_dec").over(Window.partitionBy())) + F.sum("_rest").over(Window.partitionBy())
    total = _dbl("_total_dec") + F.col("_rest")
    out = totals.select(
        "family",
        total.alias("total_sales"),
        r2(safe_ratio(total, grand) * F.lit(100.0)).alias("pct"),
        "rows",
    )
    ranked = dense_rank_by(out, [F.desc("total_sales"), F.asc("family")])
    return ranked.select("family", "total_sales", "pct", "rows", "rank")


def family_share(src: DataFrame | WideRollups, k: int = FAMILY_SHARE_K) -> DataFrame:
    """The ``k`` best-selling families and their share of all sales;
    ``top_pct`` is the rounded sum of the ``k`` rounded shares."""
    totals = family_totals(src)
    # One row per family: the grand total is a window over those rows.
    grand = _dbl(F.sum("_total_dec").over(Window.partitionBy())) + F.sum("_rest").over(Window.partitionBy())
    total = _dbl("_total_dec") + F.col("_rest")
    shares = totals.select(
        "family",
        total.alias("total_sales"),
        r2(safe_ratio(total, grand) * F.lit(100.0)).alias("pct"),
    )
    head = top_k(shares, [F.desc("total_sales"), F.asc("family")], k)
    return head.select(
        "rank",
        "family",
        "total_sales",
        "pct",
        r2(F.sum("pct").over(Window.partitionBy())).alias("top_pct"),
    )


# ------------------------------------------------------------------ stores


def store_totals(src: DataFrame | WideRollups) -> DataFrame:
    sd = as_rollups(src).store_day
    return sd.groupBy("store_nbr").agg(
        _total0("sales").alias("total_sales"),
        F.sum("rows").alias("rows"),
        F.max("city").alias("city"),
        F.max("state").alias("state"),
    )


def store_ranking(src: DataFrame | WideRollups, k: int = STORE_RANKING_K) -> DataFrame:
    """The ``k`` stores with the highest and the ``k`` with the lowest total."""
    return _side_output(store_totals(src), "store_nbr", "total_sales", k)


def store_sales_totals(src: DataFrame | WideRollups) -> DataFrame:
    """Every store with its city, state, total, rows and rank."""
    ranked = dense_rank_by(store_totals(src), [F.desc("total_sales"), F.asc("store_nbr")])
    return ranked.select("store_nbr", "city", "state", "total_sales", "rows", "rank")


# --------------------------------------------------------------- geography


def _geo_groups(src: DataFrame | WideRollups) -> DataFrame:
    """Per level ('city', 'state') and name: exact sum, counts and stores.

    One pass over the store-day rollup with grouping sets; the distinct
    store count comes from a first grouping that includes the store.
    """
    sd = as_rollups(src).store_day
    per_store = sd.groupingSets(
        [["city", "store_nbr"], ["state", "store_nbr"]], "city", "state", "store_nbr"
    ).agg(
        units_total("sales_units").alias("s"),
        F.sum("sales_rest").alias("rest"),
        F.sum("sales_count").alias("n"),
        F.sum("rows").alias("rows"),
        F.grouping("city").alias("_gc"),
    )
    labeled = per_store.select(
        F.when(F.col("_gc") == 0, F.lit("city")).otherwise(F.lit("state")).alias("level"),
        F.when(F.col("_gc") == 0, F.col("city")).otherwise(F.col("state")).alias("name"),
        "store_nbr", "s", "rest", "n", "rows",
    )
    return labeled.groupBy("level", "name").agg(
        F.sum("s").alias("s"),
        F.sum("rest").alias("rest"),
        F.sum("n").alias("n"),
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("stores"),
    )


def geo_mean_sales(src: DataFrame | WideRollups) -> DataFrame:
    """Average sales per wide row for every city and every state."""
    g = _geo_groups(src)
    return g.select(
        "level", "name", r2(_mean(_dbl("s") + F.col("rest"), "n")).alias("avg_sales"), "rows", "stores"
    )


def geo_leaders(src: DataFrame | WideRollups) -> DataFrame:
    """The city and the state with the highest average sales per row."""
    g = geo_mean_sales(src).where(F.col("avg_sales").isNotNull())
    # One row per city or state: the geography's size, not the fact's.
    w = Window.partitionBy("level").orderBy(F.desc("avg_sales"), F.asc("name"))
    return (
        g.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("level", "name", "avg_sales")
    )


# ------------------------------------------------------------------- years


def annual_growth(src: DataFrame | WideRollups) -> DataFrame:
    """Total sales per calendar year and growth from the first to the last."""
    fd = as_rollups(src).family_day
    yearly = fd.groupBy(F.year("date").alias("year")).agg(
        _total0("sales").alias("total_sales")
    )
    # One row per year.
    all_years = Window.partitionBy()
    first = F.min_by("total_sales", "year").over(all_years)
    last = F.max_by("total_sales", "year").over(all_years)
    return yearly.select(
        F.col("year").cast("int").alias("year"),
        "total_sales",
        r2(pct_change(last, first)).alias("growth_pct"),
    )


# ---------------------------------------------------------------- holidays


def chain_daily(src: DataFrame | WideRollups) -> DataFrame:
    fd = as_rollups(src).family_day
    return fd.groupBy("date").agg(
        _sum0("sales_units").alias("_total_dec"),
        _rest0("sales_rest").alias("_rest"),
        F.sum("rows").alias("rows"),
        F.max("national").alias("national"),
    )


def chain_daily_totals(src: DataFrame | WideRollups) -> DataFrame:
    """Chain-wide sales per date with rows, stores, holiday flag and oil price."""
    sd = as_rollups(src).store_day
    return sd.groupBy("date").agg(
        _total0("sales").alias("total_sales"),
        F.sum("rows").alias("rows"),
        F.countDistinct("store_nbr").alias("stores"),
        F.max("national").alias("national"),
        F.max("oil_price").alias("oil_price"),
    )


def holiday_impact(src: DataFrame | WideRollups) -> DataFrame:
    """Mean chain-wide daily sales on national holidays and on other days,
    and the change between the two rounded means."""
    daily = chain_daily(src)

    def mean_on(days: Column) -> Column:
        return _dbl(F.avg(F.when(days, F.col("_total_dec")))) + F.avg(F.when(days, F.col("_rest")))

    rounded = daily.agg(r2(mean_on(F.col("national"))).alias("holiday_avg"), r2(mean_on(~F.col("national"))).alias("normal_avg"))
    return rounded.select(
        "holiday_avg", "normal_avg", r2(pct_change("holiday_avg", "normal_avg")).alias("diff_pct")
    )


def holiday_window_dates(
    src: DataFrame | WideRollups, before: int = WINDOW_BEFORE, after: int = WINDOW_AFTER
) -> DataFrame:
    """Dates within ``before`` days before and ``after`` days after a
    national holiday that has sales rows, each date once."""
    fd = as_rollups(src).family_day
    holidays = fd.where(F.col("national")).select("date").distinct()
    near = holidays.select(
        F.col("date").alias("_holiday"),
        F.explode(
            F.sequence(F.date_sub("date", before), F.date_add("date", after))
        ).alias("date"),
    )
    windows = near.groupBy("date").agg(
        F.max(F.col("_holiday") == F.col("date")).alias("is_holiday"),
        F.count(F.lit(1)).cast("int").alias("holidays_near"),
    )
    sales_dates = fd.select("date").distinct().withColumn("has_sales", F.lit(True))
    # Both sides hold one row per calendar date.
    return windows.join(F.broadcast(sales_dates), "date", "left").select(
        "date",
        "is_holiday",
        F.coalesce("has_sales", F.lit(False)).alias("has_sales"),
        "holidays_near",
    )


def holiday_window_sales(
    src: DataFrame | WideRollups,
    before: int = WINDOW_BEFORE,
    after: int = WINDOW_AFTER,
    k: int = SIDE_K,
) -> DataFrame:
    """Mean family-day sales on the dates around national holidays; the
    ``k`` best and worst families."""
    r = as_rollups(src)
    window = holiday_window_dates(r, before, after).where("has_sales").select("date")
    fd = r.family_day.join(F.broadcast(window), "date", "left_semi")
    means = fd.groupBy("family").agg(r2(_dbl(F.avg(_value0("sales_units"))) + F.avg(_day_rest())).alias("avg_sales"))
    return _side_output(means, "family", "avg_sales", k)


def family_holiday_means(src: DataFrame | WideRollups) -> DataFrame:
    """Per family: mean family-day sales on national holidays and on other
    days (unrounded) and the change."""
    fd = as_rollups(src).family_day

    def mean_on(days: Column) -> Column:
        return _dbl(F.avg(F.when(days, _value0("sales_units")))) + F.avg(F.when(days, _day_rest()))

    means = fd.groupBy("family").agg(
        mean_on(F.col("national")).alias("holiday_mean"), mean_on(~F.col("national")).alias("normal_mean")
    )
    return means.withColumn("change_pct", r2(pct_change("holiday_mean", "normal_mean")))


def holiday_sensitivity(src: DataFrame | WideRollups, k: int = SIDE_K) -> DataFrame:
    """Families that gain or lose most on national holidays."""
    return _side_output(family_holiday_means(src), "family", "change_pct", k)


# -------------------------------------------------------------- promotions


def promotion_comparison(src: DataFrame | WideRollups) -> DataFrame:
    """Mean sales per row with and without promotion, all families together."""
    fd = as_rollups(src).family_day
    return fd.agg(
        r2(_mean(_total("promo"), F.sum("promo_count"))).alias("promo_avg"),
        r2(_mean(_total("nopromo"), F.sum("nopromo_count"))).alias("no_promo_avg"),
    )


def _family_promotion(src: DataFrame | WideRollups) -> DataFrame:
    fd = as_rollups(src).family_day
    return fd.groupBy("family").agg(
        units_total("promo_units").alias("ps"),
        F.sum("promo_rest").alias("pr"),
        F.sum("promo_count").alias("pn"),
        units_total("nopromo_units").alias("us"),
        F.sum("nopromo_rest").alias("ur"),
        F.sum("nopromo_count").alias("un"),
        F.sum("promoted_rows").alias("promo_rows"),
        F.sum("unpromoted_rows").alias("no_promo_rows"),
    )


def family_promotion_means(src: DataFrame | WideRollups) -> DataFrame:
    """Per family: rounded mean sales with and without promotion, the uplift
    between the rounded means and the row counts of each side."""
    per = _family_promotion(src)
    means = per.select(
        "family",
        r2(_mean(_dbl("ps") + F.col("pr"), "pn")).alias("promo_mean"),
        r2(_mean(_dbl("us") + F.col("ur"), "un")).alias("no_promo_mean"),
        "promo_rows",
        "no_promo_rows",
    )
    return means.select(
        "family",
        "promo_mean",
        "no_promo_mean",
        r2(pct_change("promo_mean", "no_promo_mean")).alias("uplift_pct"),
        "promo_rows",
        "no_promo_rows",
    )


def promotion_uplift(src: DataFrame | WideRollups, k: int = SIDE_K) -> DataFrame:
    """The ``k`` families with the largest promotion uplift (from rounded
    means), with the overall uplift (from unrounded means)."""
    per = _family_promotion(src)
    # One row per family: the overall means are windows over those rows.
    everything = Window.partitionBy()
    overall = r2(
        pct_change(
            _mean(_dbl(F.sum("ps").over(everything)) + F.sum("pr").over(everything), F.sum("pn").over(everything)),
            _mean(_dbl(F.sum("us").over(everything)) + F.sum("ur").over(everything), F.sum("un").over(everything)),
        )
    )
    fam = per.select(
        "family",
        r2(
            pct_change(r2(_mean(_dbl("ps") + F.col("pr"), "pn")), r2(_mean(_dbl("us") + F.col("ur"), "un")))
        ).alias("uplift_pct"),
        overall.alias("overall_uplift_pct"),
    ).where(F.col("uplift_pct").isNotNull())
    head = top_k(fam, [F.desc("uplift_pct"), F.asc("family")], k)
    return head.select("rank", "family", "uplift_pct", "overall_uplift_pct")


# --------------------------------------------------------------------- oil


def monthly_sales_oil_series(src: DataFrame | WideRollups) -> DataFrame:
    """Per month: total sales, mean oil price over the month's wide rows
    (each day weighs by its rows; two decimals) and the row count."""
    return _monthly_series(as_rollups(src).family_day)


def _monthly_series(family_days: DataFrame) -> DataFrame:
    return family_days.groupBy(year_month("date").alias("year_month")).agg(
        _total0("sales").alias("total_sales"),
        r2(_mean(_total("oil"), F.sum("oil_count"))).alias("oil_price"),
        F.sum("rows").alias("rows"),
    )


def oil_sales_correlation(src: DataFrame | WideRollups) -> DataFrame:
    """Correlation between monthly total sales and monthly mean oil price."""
    series = monthly_sales_oil_series(src)
    return series.agg(r3(pearson("total_sales", "oil_price")).alias("pearson_r"))


def oil_lag_correlations(
    src: DataFrame | WideRollups,
    start: str = LAG_START,
    end: str = LAG_END,
    max_lag: int = MAX_LAG,
) -> DataFrame:
    """Correlation of sales with the oil price ``k`` months earlier, for
    every ``k`` in ``-max_lag..max_lag``, within the months ``start`` to
    ``end``.  The series is cut first and shifted by position, so a
    missing month is closed up."""
    series = _monthly_series(as_rollups(src).family_day.where(in_months("date", start, end)))
    # The months of one period: a bounded series.
    pos = series.withColumn("_t", F.row_number().over(Window.orderBy("year_month")))
    sales = pos.select("_t", "total_sales")
    lags = F.sequence(F.lit(-max_lag), F.lit(max_lag))
    shifted = pos.select(
        F.explode(lags).alias("lag_months"), "_t", F.col("oil_price").alias("_oil")
    ).select("lag_months", (F.col("_t") + F.col("lag_months")).alias("_t"), "_oil")
    pairs = sales.join(shifted, "_t")
    complete = F.col("total_sales").isNotNull() & F.col("_oil").isNotNull()
    per_lag = pairs.groupBy("lag_months").agg(
        F.count_if(complete).cast("bigint").alias("pairs"),
        r3(pearson("total_sales", "_oil")).alias("pearson_r"),
    )
    every_lag = series.sparkSession.range(-max_lag, max_lag + 1).select(
        F.col("id").cast("int").alias("lag_months")
    )
    return every_lag.join(per_lag, "lag_months", "left").select(
        "lag_months",
        F.coalesce("pairs", F.lit(0).cast("bigint")).alias("pairs"),
        "pearson_r",
    )


def oil_sales_best_lag(
    src: DataFrame | WideRollups,
    start: str = LAG_START,
    end: str = LAG_END,
    max_lag: int = MAX_LAG,
) -> DataFrame:
    """The lag whose rounded correlation is largest in absolute value
    (ties to the lowest lag); no row when every correlation is null."""
    lags = oil_lag_correlations(src, start, end, max_lag).where(
        F.col("pearson_r").isNotNull()
    )
    return (
        lags.orderBy(F.desc(F.abs("pearson_r")), F.asc("lag_months"))
        .limit(1)
        .select("lag_months", "pearson_r")
    )


# ----------------------------------------------------------------- periods


def city_period_means(
    src: DataFrame | WideRollups,
    before: tuple[str, str] = PERIOD_BEFORE,
    after: tuple[str, str] = PERIOD_AFTER,
) -> DataFrame:
    """Per city with rows in both periods: mean sales per row in each
    period (unrounded) and the change."""
    sd = as_rollups(src).store_day
    in_before = in_months("date", *before)
    in_after = in_months("date", *after)
    per = sd.where(in_before | in_after).groupBy("city").agg(
        (_dbl(units_total(F.when(in_before, F.col("sales_units")))) + F.sum(F.when(in_before, F.col("sales_rest")))).alias("bs"),
        F.sum(F.when(in_before, F.col("sales_count"))).alias("bn"),
        F.sum(F.when(in_before, F.col("rows"))).alias("brows"),
        (_dbl(units_total(F.when(in_after, F.col("sales_units")))) + F.sum(F.when(in_after, F.col("sales_rest")))).alias("as_"),
        F.sum(F.when(in_after, F.col("sales_count"))).alias("an"),
        F.sum(F.when(in_after, F.col("rows"))).alias("arows"),
    )
    both = per.where((F.col("brows") > 0) & (F.col("arows") > 0))
    out = both.select(
        "city",
        _mean("bs", "bn").alias("before_mean"),
        _mean("as_", "an").alias("after_mean"),
    )
    return out.withColumn("change_pct", r2(pct_change("after_mean", "before_mean")))


def city_period_change(
    src: DataFrame | WideRollups,
    before: tuple[str, str] = PERIOD_BEFORE,
    after: tuple[str, str] = PERIOD_AFTER,
    k: int = CITY_K,
) -> DataFrame:
    """The ``k`` cities with the lowest change in mean sales per row."""
    means = city_period_means(src, before, after).where(F.col("change_pct").isNotNull())
    head = top_k(means, [F.asc("change_pct"), F.asc("city")], k)
    return head.select("rank", "city", "change_pct")


# ------------------------------------------------------ tickets and stores


def store_ticket_table(src: DataFrame | WideRollups) -> DataFrame:
    """Per store: sales, transactions under both counting rules and the
    average ticket under each.

    ``row_transactions`` adds a store-day's receipt count once per wide row
    (once per family sold), as the report has always computed it;
    ``store_day_transactions`` adds it once per store-day, which gives the
    true average ticket.
    """
    sd = as_rollups(src).store_day
    per = sd.groupBy("store_nbr").agg(
        _total0("sales").alias("total_sales"),
        F.sum("row_transactions").alias("row_transactions"),
        F.sum("day_transactions").alias("store_day_transactions"),
    )
    return per.select(
        "store_nbr",
        "total_sales",
        "row_transactions",
        "store_day_transactions",
        r2(safe_ratio("total_sales", "row_transactions")).alias("row_ticket"),
        r2(safe_ratio("total_sales", "store_day_transactions")).alias("store_day_ticket"),
    )


def _grain_column(grain: str, prefix: str) -> str:
    if grain == "row":
        return f"row_{prefix}"
    if grain == "store_day":
        return f"store_day_{prefix}"
    raise ValueError("grain must be 'row' or 'store_day'")


def transactions_sales_correlation(
    src: DataFrame | WideRollups, grain: str = "row"
) -> DataFrame:
    """Correlation across stores between total sales and total transactions.

    ``grain='row'`` sums transactions over wide rows; ``'store_day'``
    counts each store-day once."""
    tx = _grain_column(grain, "transactions")
    table = store_ticket_table(src)
    return table.agg(r3(pearson("total_sales", tx)).alias("pearson_r"))


def average_ticket(
    src: DataFrame | WideRollups, k: int = SIDE_K, grain: str = "row"
) -> DataFrame:
    """Stores with the highest and lowest average ticket (sales per
    transaction, two decimals)."""
    ticket = _grain_column(grain, "ticket")
    table = store_ticket_table(src).select(
        "store_nbr", F.col(ticket).alias("avg_ticket")
    )
    return _side_output(table, "store_nbr", "avg_ticket", k)


# ------------------------------------------------------------ shared tables


def family_day_totals(src: DataFrame | WideRollups) -> DataFrame:
    """Daily sales per family with counts and the national-holiday flag."""
    fd = as_rollups(src).family_day
    return fd.select(
        "date",
        "family",
        (_dbl(_value0("sales_units")) + _day_rest()).alias("total_sales"),
        "sales_count",
        "rows",
        "promoted_rows",
        "national",
    )


def store_month_totals(src: DataFrame | WideRollups) -> DataFrame:
    """Monthly sales and transactions per store."""
    sd = as_rollups(src).store_day
    return sd.groupBy("store_nbr", year_month("date").alias("year_month")).agg(
        F.max("city").alias("city"),
        _total0("sales").alias("total_sales"),
        F.sum("sales_count").alias("sales_count"),
        F.sum("rows").alias("rows"),
        F.sum("row_transactions").alias("row_transactions"),
        F.sum("day_transactions").alias("store_day_transactions"),
        F.countDistinct("date").alias("store_days"),
    )

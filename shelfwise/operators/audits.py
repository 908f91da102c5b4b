"""Checks that run before and after consolidation: date text, key
repetition, lookup coverage and the balance of rows and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import is_bad_date_text, try_parse_date
from shelfwise.functions.numeric import to_rest, to_units, units_total
from shelfwise.operators.consolidation import by_store_day, daily_oil_filled


def date_text_check(raw: DataFrame, dataset: str, column: str = "date") -> DataFrame:
    """Rows, null dates, date texts that do not name a calendar day in
    ``yyyy-MM-dd`` form, and the earliest and latest valid dates."""
    c = F.col(column)
    parsed = try_parse_date(c)
    return raw.agg(
        F.lit(dataset).alias("dataset"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c.isNull()).cast("bigint").alias("null_dates"),
        F.count_if(is_bad_date_text(c)).cast("bigint").alias("bad_dates"),
        F.min(parsed).alias("min_date"),
        F.max(parsed).alias("max_date"),
    )


def key_repetition(df: DataFrame, dataset: str, keys: list[str]) -> DataFrame:
    """How a key repeats: table rows, distinct key values, values on more
    than one row and the rows carrying them.  Nulls are a value of their
    own; text compares exactly."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit(dataset).alias("dataset"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("rows_in_repeated_keys"),
    )


#: The natural keys the joins rely on, per raw extract.
JOIN_KEYS = (
    ("store_sales", ["id"]),
    ("store_sales", ["date", "store_nbr", "family"]),
    ("stores", ["store_nbr"]),
    ("daily_transactions", ["date", "store_nbr"]),
    ("oil_prices", ["date"]),
    ("holiday_events", ["date"]),
)


def key_duplicate_audit(raw: dict[str, DataFrame]) -> DataFrame:
    parts = [key_repetition(raw[d], d, keys) for d, keys in JOIN_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def oil_null_median(raw_oil: DataFrame, column: str = "dcoilwtico") -> DataFrame:
    """Null oil prices and the exact median that fills them."""
    c = F.col(column)
    summary = raw_oil.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c.isNull()).cast("bigint").alias("null_prices"),
        F.median(c).cast("double").alias("median_price"),
    )
    return summary.withColumn(
        "filled_nulls_after",
        F.when(F.col("median_price").isNull(), F.col("null_prices")).otherwise(F.lit(0)).cast("bigint"),
    )


def _multiplicity(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def join_coverage_audit(
    sales: DataFrame,
    stores: DataFrame,
    transactions: DataFrame,
    oil: DataFrame,
    holidays: DataFrame,
) -> DataFrame:
    """Sales rows touched by each lookup gap, and the wide rows that
    repeated lookups add.

    Store repeats are counted first (``m_store - 1`` extra rows per sales
    row), then store-day repeats on the rows the store join produced
    (``m_store * (m_day - 1)``), so the two add up to all extra wide rows.
    """
    store_m = _multiplicity(stores, ["store_nbr"], "_ms")
    day_m = _multiplicity(transactions, ["date", "store_nbr"], "_md")
    oil_daily = daily_oil_filled(sales.select("date"), oil).select(
        "date", F.col("oil_price").alias("_oil")
    )
    hol_dates = holidays.select("date").distinct().withColumn("_hol", F.lit(True))
    s = (
        sales.select("date", "store_nbr")
        .join(store_m, "store_nbr", "left")
        .join(by_store_day(day_m), ["date", "store_nbr"], "left")
        # One row per calendar date each.
        .join(F.broadcast(oil_daily), "date", "left")
        .join(F.broadcast(hol_dates), "date", "left")
    )
    ms = F.coalesce(F.col("_ms"), F.lit(1))
    md = F.coalesce(F.col("_md"), F.lit(1))
    counts = s.agg(
        F.count_if(F.col("_ms").isNull()).cast("bigint").alias("no_store"),
        F.count_if(F.col("_md").isNull()).cast("bigint").alias("no_transactions"),
        F.count_if(F.col("_oil").isNull()).cast("bigint").alias("no_oil_price"),
        F.count_if(F.col("_hol").isNull()).cast("bigint").alias("no_holiday"),
        F.coalesce(F.sum(ms - 1), F.lit(0)).cast("bigint").alias("extra_from_store_repeats"),
        F.coalesce(F.sum(ms * (md - 1)), F.lit(0)).cast("bigint").alias("extra_from_store_day_repeats"),
    )
    names = [
        "no_store", "no_transactions", "no_oil_price", "no_holiday",
        "extra_from_store_repeats", "extra_from_store_day_repeats",
    ]
    return counts.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("rows")) for n in names]
            )
        )
    )


def consolidation_balance_check(sales: DataFrame, wide: DataFrame) -> DataFrame:
    """Rows and exact sales totals before and after the joins.

    Totals are compared in both of their parts: millionths exactly, and the
    rest, whose sum as a double depends on the order of rows, closely."""

    def parts(table: DataFrame, prefix: str) -> DataFrame:
        units = F.coalesce(units_total(to_units("sales")), F.lit(0).cast("decimal(38,6)"))
        rest = F.coalesce(F.sum(to_rest("sales")), F.lit(0.0))
        return table.agg(F.count(F.lit(1)).alias(f"{prefix}_rows"), units.alias("units"), rest.alias("rest"))

    # One scalar subquery carries the wide figures, so the wide table is read once.
    w = parts(wide, "wide").select(F.struct("wide_rows", "units", "rest").alias("w")).scalar()
    wide_rows, wide_units, wide_rest = w.getField("wide_rows"), w.getField("units"), w.getField("rest")
    same_rest = wide_rest.eqNullSafe(F.col("rest")) | (F.abs(wide_rest - F.col("rest")) <= F.abs("rest") * 1e-9)
    return parts(sales, "sales").select(
        "sales_rows",
        wide_rows.alias("wide_rows"),
        (F.col("units").cast("double") + F.col("rest")).alias("sales_total"),
        (wide_units.cast("double") + wide_rest).alias("wide_total"),
        (wide_rows - F.col("sales_rows")).alias("extra_rows"),
        ((wide_rows == F.col("sales_rows")) & (wide_units == F.col("units")) & same_rest).alias("balanced"),
    )

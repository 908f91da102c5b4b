"""Consolidation: the sales fact widened with its four lookups.

Plan shape, chosen for a fact that grows without bound:

* transactions are keyed by store-day and grow with the fact, so both sides
  are dealt by ``(date, store_nbr)`` and each task holds its own store-days
  (:func:`by_store_day`); AQE splits a skewed partition.  A table that is stored
  in folders is dealt by them instead, once for the join and for the files
  (:func:`deal_with_transactions`);
* stores grow with the number of stores; no hint, Spark chooses by their size.
  They come after the sales are dealt, so that their texts are not shuffled;
* oil and holidays are first reduced to one row per calendar date, so their
  size is bounded by the date span (a few thousand rows), and are broadcast.
  The forward fill runs over those per-date rows, never over the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.schemas import NATIONAL_LOCALE, NO_HOLIDAY_FILL, WIDE_COLUMNS, WORK_DAY_TYPE

HOLIDAY_COLUMNS = ("holiday_type", "locale", "locale_name", "description", "transferred")


def national_holiday(
    locale: str = "locale", transferred: str = "transferred", holiday_type: str = "holiday_type"
) -> Column:
    """A national holiday that was celebrated on the day: locale National,
    not transferred, and not a make-up work day.  Never null."""
    return F.coalesce(
        (F.col(locale) == F.lit(NATIONAL_LOCALE))
        & ~F.col(transferred)
        & (F.col(holiday_type) != F.lit(WORK_DAY_TYPE)),
        F.lit(False),
    )


def holiday_per_date(clean_holidays: DataFrame) -> DataFrame:
    """One row per date: the event listed first (smallest ``seq``), how many
    events the date has, and its national-holiday flag.

    A local event listed before a national holiday hides it, as the
    calendar's order says.  Grouping by date (rather than a window) lets
    the optimizer know the result is unique per date.
    """
    first = clean_holidays.groupBy("date").agg(
        F.min_by(F.struct(*HOLIDAY_COLUMNS, "seq"), "seq").alias("_first"),
        F.count(F.lit(1)).alias("events"),
    )
    return first.select(
        "date",
        *[F.col(f"_first.{c}").alias(c) for c in (*HOLIDAY_COLUMNS, "seq")],
        "events",
    ).withColumn("national", national_holiday())


def oil_per_date(clean_oil: DataFrame) -> DataFrame:
    """Clean oil reduced to one price per date (repeated dates are copies)."""
    return clean_oil.groupBy("date").agg(F.max("oil_price").alias("oil_price"))


def daily_oil_filled(sales_dates: DataFrame, clean_oil: DataFrame) -> DataFrame:
    """The oil price each sales date uses.

    ``quoted`` dates take their own price.  Other dates take the price of
    the latest earlier *sales* date that is quoted; before the first such
    date the price is null.  A quote on a date without sales is never used,
    so this is not an as-of join on the oil calendar.

    Runs over distinct sales dates only (one row per calendar day), so the
    ordered window sees a bounded number of rows.
    """
    dates = sales_dates.select("date").distinct()
    quotes = oil_per_date(clean_oil).withColumn("_quoted", F.lit(True))
    joined = dates.join(F.broadcast(quotes), "date", "left")
    carried = F.last(
        F.when(F.col("_quoted"), F.struct(F.col("oil_price").alias("p"))), ignorenulls=True
    ).over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return joined.select(
        "date",
        F.coalesce(F.col("_quoted"), F.lit(False)).alias("quoted"),
        carried.getField("p").alias("oil_price"),
    )


def by_store_day(lookup: DataFrame) -> DataFrame:
    """A lookup with rows per store-day, to be joined by a shuffle.  Spark takes a
    table's size from its compressed files, and would send millions of store-days
    through the driver to every executor as if they were small.  Hashing them
    spares the far longer sales side a sort."""
    return lookup.hint("shuffle_hash")


def folder_shares(spark: SparkSession) -> int:
    """Tasks that the rows of one folder are dealt to, if a table has some fifty."""
    return 1 + int(spark.conf.get("spark.sql.shuffle.partitions")) // 50


def deal_with_transactions(sales: DataFrame, transactions: DataFrame, folder: str, value: Column) -> DataFrame:
    """The left join of sales with their store-day, laid out for a table with a
    folder for each ``value``, a function of the date; column ``folder`` holds it.

    A join by store-day would need a second shuffle for the folders.  Here sales and
    store-days are dealt together by folder and a hash of the store, and each sales
    row finds its store-day's rows beside it."""
    known = transactions.where("date is not null and store_nbr is not null")
    known = known.select("date", "store_nbr", F.struct("transactions").alias("_match"))
    rows = sales.withColumn("_sale", F.lit(True)).unionByName(known, allowMissingColumns=True)
    share = F.pmod(F.xxhash64("store_nbr"), F.lit(folder_shares(sales.sparkSession)))
    dealt = rows.withColumn(folder, value).withColumn("_share", share).repartition(folder, "_share")
    store_day = Window.partitionBy(folder, "_share", "date", "store_nbr")
    matched = dealt.withColumn("_matches", F.collect_list("_match").over(store_day)).where("_sale")
    matched = matched.withColumn("_match", F.explode_outer("_matches"))
    joined = matched.select(*sales.columns, "_match.transactions", folder)
    return joined.sortWithinPartitions(folder, "date", "store_nbr", "family", "id")


def consolidate(
    sales: DataFrame,
    stores: DataFrame,
    transactions: DataFrame,
    oil: DataFrame,
    holidays: DataFrame,
    folder: tuple[str, Column] | None = None,
) -> DataFrame:
    """The wide table: one row per clean sales row, per matching store row,
    per matching store-day row; columns in :data:`WIDE_COLUMNS` order.

    Repeated store numbers or store-days multiply rows, as left joins do.
    Unmatched transactions become 0, unmatched holiday columns get the
    no-holiday labels, and the oil price is carried forward over sales dates.
    """
    oil_daily = daily_oil_filled(sales.select("date"), oil)
    return widen(sales, stores, transactions, oil_daily, holiday_per_date(holidays), folder)


def widen(
    sales: DataFrame,
    stores: DataFrame,
    transactions: DataFrame,
    oil_daily: DataFrame,
    holiday_dates: DataFrame,
    folder: tuple[str, Column] | None = None,
) -> DataFrame:
    """Join sales rows (a batch or a stream) with ready lookups: stores,
    transactions, the per-date oil price of :func:`daily_oil_filled` and
    the per-date event of :func:`holiday_per_date`.

    ``folder``, a column's name and value, lays the rows out for a table with such
    folders, before the broadcast joins, which keep their order.  The column stays
    behind the others."""
    oil_cols = oil_daily.select("date", "oil_price")
    hol = holiday_dates.select("date", *HOLIDAY_COLUMNS)
    if folder:
        joined = deal_with_transactions(sales, transactions, *folder)
    else:
        joined = sales.join(by_store_day(transactions), ["date", "store_nbr"], "left")
    added = [folder[0]] if folder else []
    # One row per calendar date: bounded, safe to broadcast.
    wide = joined.join(stores, "store_nbr", "left").join(F.broadcast(oil_cols), "date", "left").join(F.broadcast(hol), "date", "left")
    return wide.fillna({"transactions": 0, **NO_HOLIDAY_FILL}).select(*WIDE_COLUMNS, *added)


def with_national(wide: DataFrame, name: str = "national") -> DataFrame:
    """The wide table plus its national-holiday flag."""
    return wide.withColumn(name, national_holiday())

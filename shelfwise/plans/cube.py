"""The dashboard's pre-summed table: every subtotal by month, state, family and
national holiday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import year_month
from shelfwise.functions.numeric import safe_ratio, to_rest, to_units, units_total

DIMENSIONS = ("year_month", "state", "family", "national")


def with_totals(rows: DataFrame, *dimensions: str) -> DataFrame:
    """Each row once for every subset of ``dimensions``: those outside it are null,
    and ``by_<dimension>`` tells whether it is inside.  Unlike Spark's cube, this
    leaves the rows in the tasks that they were dealt to."""
    for name in dimensions:
        rows = rows.withColumn(f"by_{name}", F.explode(F.array(F.lit(True), F.lit(False))))
        rows = rows.withColumn(name, F.when(F.col(f"by_{name}"), F.col(name)))
    return rows


def dashboard_cube(lines: DataFrame, stores: DataFrame, transactions: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row for each combination of values of each subset of DIMENSIONS.

    ``lines`` are usable sales lines, of which copies count once, ``stores`` has one
    row a store with its state, ``transactions`` clean receipt counts, ``holidays``
    the calendar with one row a date.  ``grouped_by`` names the dimensions of the
    row; the others are null.

    Receipts are those of store-days: one that sold several families counts once for
    each in a row about a family, and once elsewhere."""
    # A store's lines and receipts are dealt once, and all its own totals are made where
    # they lie.  In order of family and id, copies of a line stand side by side.
    sold = lines.select("store_nbr", "date", "family", "id", "sales")
    known = transactions.where("date is not null and store_nbr is not null").select("store_nbr", "date", F.col("transactions").alias("receipts"))
    store_day = Window.partitionBy("store_nbr", "date")
    ordered = store_day.orderBy("family", "id")
    new_family = (F.row_number().over(ordered) == 1) | ~F.lag("family").over(ordered).eqNullSafe(F.col("family"))
    rows = sold.unionByName(known, allowMissingColumns=True).repartition("store_nbr").select(
        "*",
        (F.row_number().over(ordered) == 1).alias("new_day"),
        new_family.alias("new_family"),
        (new_family | ~F.lag("id").over(ordered).eqNullSafe(F.col("id"))).alias("new_line"),
        F.max("receipts").over(store_day).alias("day_receipts"),
        F.count("sales").over(store_day).alias("day_lines"),
    )
    # One row for each date of the calendar.
    rows = rows.where("day_lines > 0").join(F.broadcast(holidays.select("date", "national")), "date", "left")
    line = F.col("new_line") & F.col("sales").isNotNull()
    months = rows.groupBy("store_nbr", F.trunc("date", "month").alias("year_month"), "family", F.coalesce("national", F.lit(False)).alias("national")).agg(
        F.count_if(line).alias("lines"),
        F.sum(F.when(line, to_units("sales"))).alias("units"),
        F.sum(F.when(line, to_rest("sales"))).alias("rest"),
        F.sum(F.when(F.col("new_family") & F.col("sales").isNotNull(), F.col("day_receipts"))).alias("by_family_receipts"),
        F.sum(F.when(F.col("new_day"), F.col("day_receipts"))).alias("day_receipts"),
    )
    own = with_totals(months, "year_month", "family", "national")
    own = own.groupBy("store_nbr", "by_year_month", "year_month", "by_family", "family", "by_national", "national").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("rest").alias("rest"),
        F.when(F.col("by_family"), F.sum("by_family_receipts")).otherwise(F.sum("day_receipts")).alias("receipts"),
    ).where("lines > 0")

    # Now a store has one row at most in each group.
    groups = with_totals(own.join(stores.select("store_nbr", "state"), "store_nbr", "left"), "state")
    cube = groups.groupBy(*(f"by_{c}" for c in DIMENSIONS), *DIMENSIONS).agg(
        F.sum("lines").alias("lines"),
        (units_total("units").cast("double") + F.sum("rest")).alias("total_sales"),
        F.count("*").alias("stores"),
        F.coalesce(F.sum("receipts"), F.lit(0)).cast("long").alias("transactions"),
    )
    grouped_by = F.concat_ws(",", *(F.when(F.col(f"by_{c}"), F.lit(c)) for c in DIMENSIONS)).alias("grouped_by")
    month = year_month("year_month").alias("year_month")
    ticket = safe_ratio("total_sales", "transactions").alias("ticket")
    return cube.select(grouped_by, month, "state", "family", "national", "lines", "total_sales", "stores", "transactions", ticket)

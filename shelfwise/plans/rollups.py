"""The two rollups every analysis of the wide table starts from.

Each is one aggregation over the wide table with partial (map-side)
aggregation, so a hot family or store is collapsed inside every task before
the shuffle.  Sums over fact rows are exact integer counts of millionths
(fast primitive additions), with a second sum for what millionths cannot
hold; sums over rollup rows are exact decimals.
Means are rebuilt later as ``sum / count``, never as a mean of means.

* ``family_day``: one row per (date, family).  Serves shares, yearly and
  daily totals, holiday and promotion analyses and the monthly oil series.
* ``store_day``: one row per (store, date, city, state).  Serves store
  rankings, geography, periods, tickets and the transactions correlation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import to_rest, to_units
from shelfwise.operators.consolidation import national_holiday


def _sums(name: str, c) -> list[F.Column]:
    """The sum of ``c`` in two parts: exact millionths, and the rest."""
    return [F.sum(to_units(c)).alias(f"{name}_units"), F.sum(to_rest(c)).alias(f"{name}_rest")]


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def family_day(wide: DataFrame) -> DataFrame:
    """Per (date, family): exact sales sums in millionths and counts, split
    by promotion, plus the date's national flag and oil sums."""
    promoted = F.col("onpromotion") > F.lit(0)
    unpromoted = F.col("onpromotion") == F.lit(0)
    sales = F.col("sales")
    return wide.groupBy("date", "family").agg(
        *_sums("sales", sales),
        F.count(sales).alias("sales_count"),
        F.count(F.lit(1)).alias("rows"),
        _count_if(promoted).alias("promoted_rows"),
        _count_if(unpromoted).alias("unpromoted_rows"),
        *_sums("promo", F.when(promoted, sales)),
        F.count(F.when(promoted, sales)).alias("promo_count"),
        *_sums("nopromo", F.when(unpromoted, sales)),
        F.count(F.when(unpromoted, sales)).alias("nopromo_count"),
        F.max(national_holiday()).alias("national"),
        *_sums("oil", "oil_price"),
        F.count("oil_price").alias("oil_count"),
    )


def store_day(wide: DataFrame) -> DataFrame:
    """Per (store, date, city, state): exact sales sum in millionths, row
    counts, the transactions summed over rows and the store-day's value."""
    sales = F.col("sales")
    return wide.groupBy("store_nbr", "date", "city", "state").agg(
        *_sums("sales", sales),
        F.count(sales).alias("sales_count"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("transactions").alias("row_transactions"),
        F.max("transactions").alias("day_transactions"),
        F.max(national_holiday()).alias("national"),
        F.max("oil_price").alias("oil_price"),
    )


FAMILY_DAY_KEYS = ("date", "family")
STORE_DAY_KEYS = ("store_nbr", "date", "city", "state")
FAMILY_DAY_VALUES = (
    "sales_units", "sales_rest", "sales_count", "rows", "promoted_rows", "unpromoted_rows",
    "promo_units", "promo_rest", "promo_count", "nopromo_units", "nopromo_rest", "nopromo_count",
    "national", "oil_units", "oil_rest", "oil_count",
)
STORE_DAY_VALUES = (
    "sales_units", "sales_rest", "sales_count", "rows", "row_transactions", "day_transactions",
    "national", "oil_price",
)


def store_month(store_days: DataFrame) -> DataFrame:
    """Store days summed by month, dated on its first day.  What only makes
    sense for a day, the holiday flag and the oil price, is left out."""
    sums = [c for c in STORE_DAY_VALUES if c not in ("national", "oil_price")]
    return store_days.groupBy("store_nbr", F.trunc("date", "month").alias("date"), "city", "state").agg(*(F.sum(c).alias(c) for c in sums))


def both_rollups(wide: DataFrame) -> DataFrame:
    """Both rollups from one pass over the wide table, with grouping sets;
    ``_family_set`` tells the family-day rows from the store-day rows."""
    promoted = F.col("onpromotion") > F.lit(0)
    unpromoted = F.col("onpromotion") == F.lit(0)
    sales = F.col("sales")
    return wide.groupingSets(
        [list(FAMILY_DAY_KEYS), list(STORE_DAY_KEYS)], "date", "family", "store_nbr", "city", "state"
    ).agg(
        (F.grouping("family") == 0).alias("_family_set"),
        *_sums("sales", sales),
        F.count(sales).alias("sales_count"),
        F.count(F.lit(1)).alias("rows"),
        _count_if(promoted).alias("promoted_rows"),
        _count_if(unpromoted).alias("unpromoted_rows"),
        *_sums("promo", F.when(promoted, sales)),
        F.count(F.when(promoted, sales)).alias("promo_count"),
        *_sums("nopromo", F.when(unpromoted, sales)),
        F.count(F.when(unpromoted, sales)).alias("nopromo_count"),
        F.max(national_holiday()).alias("national"),
        *_sums("oil", "oil_price"),
        F.count("oil_price").alias("oil_count"),
        F.sum("transactions").alias("row_transactions"),
        F.max("transactions").alias("day_transactions"),
        F.max("oil_price").alias("oil_price"),
    )


class WideRollups:
    """The wide table and its two rollups, built once and shared.

    With ``materialize`` each rollup is checkpointed to the shared folder
    the first time it is used, so a query that reads a rollup several times
    (and Catalyst prunes each read differently) computes the wide table
    once.  ``persist_to`` writes both rollups as tables under a folder.
    """

    def __init__(self, wide: DataFrame, materialize: bool = False):
        self.wide = wide
        self.materialize = materialize
        self._family_day: DataFrame | None = None
        self._store_day: DataFrame | None = None

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        from shelfwise.session import materialize

        return materialize(df)

    @property
    def family_day(self) -> DataFrame:
        if self._family_day is None:
            self._family_day = self._keep(family_day(self.wide))
        return self._family_day

    @property
    def store_day(self) -> DataFrame:
        if self._store_day is None:
            self._store_day = self._keep(store_day(self.wide))
        return self._store_day

    def persist_to(self, folder: str) -> "WideRollups":
        """Compute both rollups in one pass over the wide table and store them
        apart under ``folder``: family days, and stores by month, which is all
        that questions about stores and periods need."""
        from shelfwise.sources.tables import read_table, write_table

        spark = self.wide.sparkSession
        write_table(both_rollups(self.wide), f"{folder}/days", partition_by=["_family_set"])
        days = read_table(spark, f"{folder}/days")
        self._family_day = days.where("_family_set = 'true'").select(*FAMILY_DAY_KEYS, *FAMILY_DAY_VALUES)
        store_days = days.where("_family_set = 'false'").select(*STORE_DAY_KEYS, *STORE_DAY_VALUES)
        write_table(store_month(store_days), f"{folder}/store_months")
        self._store_day = read_table(spark, f"{folder}/store_months")
        return self


def as_rollups(src: DataFrame | WideRollups) -> WideRollups:
    return src if isinstance(src, WideRollups) else WideRollups(src)

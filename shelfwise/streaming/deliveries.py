"""Daily deliveries of sales lines, merged into the sales and wide tables.

A delivery holds new lines, late ones and corrections.  Each is applied as one
change to both tables: only days that lose or gain a line, or whose carried oil
price changes because a date with a quote now has sales, are written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_date_strict
from shelfwise.operators.consolidation import daily_oil_filled, holiday_per_date, widen
from shelfwise.plans.wide import clean_from_source
from shelfwise.schemas import WIDE_DDL
from shelfwise.session import materialize
from shelfwise.sources.day_tables import DAY, UNDATED, DayTables, State, day_of_row
from shelfwise.streaming.sales_stream import read_sales_stream

SALES_DDL = "id bigint, date date, store_nbr bigint, family string, sales double, onpromotion bigint"

#: Lines of a delivery whose ids are broadcast (a few megabytes); more are joined
#: by a shuffle.
MOST_BROADCAST = 500_000


def _ids(lines: DataFrame, few: bool) -> DataFrame:
    ids = lines.select("id").distinct()
    return F.broadcast(ids) if few else ids


class SalesStore:
    """The clean sales table, one row an id, and the wide table made of it."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str):
        self.spark = spark
        self.tables = DayTables(spark, root, {"sales": SALES_DDL, "wide": WIDE_DDL})
        self._stores = clean_from_source(spark, source_dir, "stores")
        self._transactions = clean_from_source(spark, source_dir, "daily_transactions")
        self._oil = materialize(clean_from_source(spark, source_dir, "oil_prices"))
        self._prices: dict[str, float | None] = {}  # those last computed
        self._holidays = materialize(holiday_per_date(clean_from_source(spark, source_dir, "holiday_events")))

    def load(self, sales: DataFrame) -> State:
        """Store the extract's clean sales as the first state, unless there is one."""
        state = self.tables.state()
        if state.number:
            return state
        written = self.tables.write("sales", sales.dropDuplicates(["id"]))
        loaded = State(days={"sales": written})
        return self._publish_with_wide(state, "", written, loaded, set(written))

    def apply(self, deliveries: DataFrame) -> State:
        """Merge clean lines with the ``delivery_date`` they came on, one delivery
        after another.  A line replaces that of its id in all values, or is new.
        Deliveries before the last one applied are left out; that one may come again."""
        state = self.tables.state()
        fresh = deliveries.where(F.col("delivery_date") >= state.change)
        lines = materialize(fresh.dropDuplicates(["delivery_date", "id"]))
        few = lines.count() <= MOST_BROADCAST
        for row in self._touched_days(state, lines, few):
            delivery = lines.where(F.col("delivery_date") == row.delivery_date).drop("delivery_date")
            changed = set(row.days)
            kept = self.tables.read("sales", state, changed).join(_ids(delivery, few), "id", "left_anti")
            written = self.tables.write("sales", kept.unionByName(delivery))
            days = {d: f for d, f in state.days["sales"].items() if d not in changed} | written
            state = self._publish_with_wide(state, row.delivery_date, written, State(days={"sales": days}), changed)
        return state

    def _touched_days(self, state: State, lines: DataFrame, few: bool) -> list[Row]:
        """The days that each delivery adds a line to or takes one from.  Stored
        lines are searched once for all of them."""
        stored = self.tables.read("sales", state).select("id", day_of_row().alias("stored_day")).join(_ids(lines, few), "id", "left_semi")
        last = F.lag(day_of_row()).over(Window.partitionBy("id").orderBy("delivery_date"))
        days = lines.select("id", "delivery_date", day_of_row().alias("day"), last.alias("last_day")).join(stored, "id", "left")
        day = F.explode(F.array("day", F.coalesce("last_day", "stored_day"))).alias("day")
        days = days.select("delivery_date", day).where("day is not null")
        # At most one value for each day of the calendar.
        return days.groupBy("delivery_date").agg(F.collect_set("day").alias("days")).orderBy("delivery_date").collect()

    def _publish_with_wide(self, last: State, change: str, written: dict[str, str], new: State, changed: set[str]) -> State:
        """Write the wide rows of all days that differ from ``last``, and publish."""
        old_prices = self._prices_of(last)
        prices = old_prices if new.days["sales"].keys() == last.days.get("sales", {}).keys() else self._prices_of(new)
        self._prices = prices
        stale = changed | {day for day, price in prices.items() if day in old_prices and old_prices[day] != price}
        transactions = self._transactions.where(F.col("date").cast("string").isin(*stale)) if last.number else self._transactions
        oil = self.spark.createDataFrame(list(prices.items()), "date string, oil_price double").withColumn("date", F.col("date").cast("date"))
        wide = widen(self.tables.read("sales", new, stale), self._stores, transactions, oil, self._holidays, folder=(DAY, day_of_row()))
        wide_written = self.tables.write("wide", wide)
        return self.tables.publish(last, change, {"sales": written, "wide": wide_written}, {"sales": changed, "wide": stale})

    def _prices_of(self, state: State) -> dict[str, float | None]:
        """The oil price of each sales date, one for a day of the calendar."""
        days = [day for day in state.days.get("sales", {}) if day != UNDATED]
        if self._prices.keys() != set(days):
            sales_dates = self.spark.createDataFrame([(day,) for day in days], "date string").select(F.col("date").cast("date"))
            self._prices = {str(row.date): row.oil_price for row in daily_oil_filled(sales_dates, self._oil).collect()}
        return self._prices

    def wide(self) -> DataFrame:
        return self.tables.read("wide", self.tables.state())

    def sales(self) -> DataFrame:
        return self.tables.read("sales", self.tables.state())


def apply_deliveries(store: SalesStore, source_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Apply all deliveries that have arrived and are not applied yet, in the order
    of their dates.  A run that was stopped goes on where it was."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        date = parse_date_strict("date", "store_sales.date").alias("date")
        store.apply(batch.select("delivery_date", "id", date, "store_nbr", "family", "sales", "onpromotion"))

    stream = read_sales_stream(store.spark, source_dir, max_files_per_trigger, "sales_deliveries")
    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()

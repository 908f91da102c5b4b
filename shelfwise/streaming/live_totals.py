"""Daily sales per store, kept current from deliveries of sales lines.

Only days that a delivery can still reach in time are kept open.  What comes later
than that goes to a table of corrections, so a closed total never changes, and
totals and corrections together equal the sums over the lines as they are now.

Each micro-batch of deliveries writes folders named after it and reads only those of
earlier ones.  A batch that is repeated after a stop replaces its own folders: no
delivery is lost or counts twice.  The folder of open days is written last and makes
the batch count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_date_strict
from shelfwise.functions.numeric import r6, to_rest, to_units, units_value
from shelfwise.plans.wide import clean_from_source
from shelfwise.sources import fs
from shelfwise.streaming.deliveries import MOST_BROADCAST
from shelfwise.streaming.sales_stream import read_sales_stream

#: A delivery is late for dates more than so many days before it.
DAYS_OPEN = 7

_STORE_DAY = ("date", "store_nbr")
_SUMS = ("lines", "units", "rest")


def _measures(sales: Column | str, sign: Column | int = 1) -> list[Column]:
    """Lines, and their sales in exact millionths with what these cannot hold."""
    sign = F.lit(sign) if isinstance(sign, int) else sign
    known = F.when(~F.isnan(sales), F.col(sales) if isinstance(sales, str) else sales)
    units, rest = F.coalesce(to_units(known), F.lit(0)), F.coalesce(to_rest(known), F.lit(0.0))
    return [F.sum(sign).cast("long").alias("lines"), F.sum(units * sign).alias("units"), F.sum(rest * sign).alias("rest")]


def _added_up(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in _SUMS))


class LiveTotals:
    """The stored totals and corrections under ``root``."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str, days_open: int = DAYS_OPEN):
        self.spark, self.root, self.days_open = spark, root.rstrip("/"), days_open
        columns = ("id", "date", "store_nbr", "sales")
        self._extract = clean_from_source(spark, source_dir, "store_sales").select(*columns)

    def load(self) -> None:
        """Total the extract's lines, unless that is done.  Until a first delivery
        comes, each of its days may still change."""
        if not self._steps():
            lines = self._extract.dropDuplicates(["id"])
            lines.groupBy(*_STORE_DAY).agg(*_measures("sales")).write.mode("overwrite").parquet(self._path("open", 0))

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        """Take in clean lines with the ``delivery_date`` they came on.  A line replaces
        that of its id, or is new.  Deliveries older than the last one are left out."""
        step = batch_id + 1
        earlier = self._read("lines", step)
        last = earlier.agg(F.max("delivery_date")).first()[0] if earlier else None
        fresh = deliveries.where(F.col("delivery_date") >= F.lit(last)) if last else deliveries
        fresh.dropDuplicates(["delivery_date", "id"]).write.mode("overwrite").parquet(self._path("lines", step))
        lines = self.spark.read.parquet(self._path("lines", step))
        n, newest = lines.agg(F.count("*"), F.max("delivery_date")).first()

        changes = self._changes(lines, earlier, n <= MOST_BROADCAST)
        late = F.coalesce(F.datediff("delivery_date", "date") > self.days_open, F.lit(False))
        changes.write.mode("overwrite").parquet(self._path("changes", step))
        changes = self.spark.read.parquet(self._path("changes", step))
        changes.where(late).write.mode("overwrite").parquet(self._path("corrections", step))

        days = self.spark.read.parquet(self._path("open", batch_id)).unionByName(changes.where(~late).drop("delivery_date"))
        days = _added_up(days, *_STORE_DAY).where("lines > 0")
        closed = F.coalesce(F.datediff(F.lit(newest), "date") > self.days_open, F.lit(False))
        days.where(closed).write.mode("overwrite").parquet(self._path("closed", step))
        days.where(~closed).write.mode("overwrite").parquet(self._path("open", step))

    def _changes(self, lines: DataFrame, earlier: DataFrame | None, few: bool) -> DataFrame:
        """What each delivery adds to and takes from each store-day.  The lines that it
        replaces are looked up by id among the extract's and those delivered before."""
        ids = lines.select("id").distinct()
        ids = F.broadcast(ids) if few else ids
        known = self._extract.withColumn("delivery_date", F.lit(None).cast("date"))
        known = known.unionByName(earlier) if earlier else known
        versions = known.join(ids, "id", "left_semi").withColumn("fresh", F.lit(False)).unionByName(lines.withColumn("fresh", F.lit(True)))
        by_id = Window.partitionBy("id").orderBy("delivery_date", "fresh")
        before = F.lag(F.struct("delivery_date", *_STORE_DAY, "sales")).over(by_id)
        versions = versions.withColumn("before", before).where("fresh")
        # The rest of a delivery may repeat lines of its first part.
        versions = versions.where("before is null or not (before.delivery_date <=> delivery_date)")
        added = F.struct(*_STORE_DAY, "sales", F.lit(1).alias("sign"))
        gone = F.struct("before.date", "before.store_nbr", "before.sales", F.lit(-1).alias("sign"))
        moved = F.explode(F.when(F.col("before").isNull(), F.array(added)).otherwise(F.array(added, gone))).alias("change")
        moved = versions.select("delivery_date", moved).select("delivery_date", "change.*")
        return moved.groupBy("delivery_date", *_STORE_DAY).agg(*_measures("sales", F.col("sign")))

    def totals(self) -> DataFrame:
        """Store-days with the lines that came in time."""
        step = max(self._steps())
        open_days, closed = self.spark.read.parquet(self._path("open", step)), self._read("closed", step + 1)
        days = closed.unionByName(open_days) if closed else open_days
        return days.select(*_STORE_DAY, "lines", _sales().alias("sales"))

    def corrections(self) -> DataFrame:
        """What late deliveries changed, per delivery and store-day."""
        found = self._read("corrections", max(self._steps()) + 1)
        if found is None:
            return self.totals().where("false").select(F.lit(None).cast("date").alias("delivery_date"), "*")
        found = _added_up(found, "delivery_date", *_STORE_DAY)
        return found.select("delivery_date", *_STORE_DAY, "lines", r6(_sales()).alias("sales"))

    def _path(self, table: str, step: int) -> str:
        return f"{self.root}/{table}/step={step}"

    def _steps(self) -> list[int]:
        """Steps that count: 0 is the extract, and each batch is one more."""
        steps = [int(n.split("=")[1]) for n in fs.list_names(self.spark, f"{self.root}/open") if n.startswith("step=")]
        return [s for s in steps if fs.exists(self.spark, f"{self._path('open', s)}/_SUCCESS")]

    def _read(self, table: str, before: int) -> DataFrame | None:
        """A table's rows from all batches before a step."""
        paths = [self._path(table, s) for s in self._steps() if 0 < s < before]
        return self.spark.read.parquet(*paths) if paths else None


def _sales() -> Column:
    return units_value("units").cast("double") + F.col("rest")


def follow_deliveries(totals: LiveTotals, source_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Take in all deliveries that have arrived and are not counted yet.  A run that was
    stopped goes on where it was."""

    def take(batch: DataFrame, batch_id: int) -> None:
        date, arrived = parse_date_strict("date", "store_sales.date"), parse_date_strict("delivery_date", "delivery_date")
        totals.apply(batch.select("id", date.alias("date"), "store_nbr", "sales", arrived.alias("delivery_date")), batch_id)

    totals.load()
    stream = read_sales_stream(totals.spark, source_dir, max_files_per_trigger, "sales_deliveries")
    query = stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()

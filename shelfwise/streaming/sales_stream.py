"""Sales rows as a stream: incremental widening and always-current totals.

The sales extract is read with Structured Streaming from its folder (new
files are new rows, taken in arrival order); the other four extracts are
lookups read in full before the stream starts.  Progress is kept in a
checkpoint folder, so a stopped job restarts where it left off: files
already processed are not read again and no row is lost.

* :func:`wide_append_stream` cleans and widens each arriving row and
  appends it to the wide table through the file sink, whose commit log
  makes each micro-batch appear exactly once.
* :func:`daily_family_totals_stream` and :func:`store_day_totals_stream`
  keep running aggregates in the state store (no watermark: a late row
  updates its own date, however old) and emit the changed groups of each
  micro-batch.  Each batch's changes are written to a folder named after
  the batch id, replacing it if a batch is replayed, and readers take each
  group's latest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_date_strict
from shelfwise.functions.numeric import to_rest, to_units, units_value
from shelfwise.operators.cleaning import clean_table
from shelfwise.operators.consolidation import by_store_day, daily_oil_filled, holiday_per_date, widen
from shelfwise.plans.wide import clean_from_source
from shelfwise.schemas import source_schema
from shelfwise.sources import fs
from shelfwise.session import materialize
from shelfwise.sources.extracts import check_schema, locate_extract


def read_sales_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, dataset: str = "store_sales"
) -> DataFrame:
    """The sales extract, or the deliveries that follow it, as a stream of raw
    rows in the declared schema.

    The files present now are checked against the declared schema first;
    an extract that is a single file is watched through its folder with a
    name filter.
    """
    path, fmt = locate_extract(spark, source_dir, dataset)
    declared = source_schema(dataset)
    if fmt != "parquet":
        raise ValueError("the sales stream reads Parquet files")
    check_schema(spark.read.parquet(path).schema, declared, dataset)
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _wait(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------- wide append


def wide_lookups(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four lookups, read in full before the stream starts.  The two that
    are computed are stored once per start: every micro-batch reads them, and a
    session cache would also answer later plans over the same folder.

    The oil price of a date without a quote is carried from the latest
    earlier sales date that has one, so the set of sales dates is taken
    from the sales extract (its date column only) up front.
    """
    sales_dates = clean_from_source(spark, source_dir, "store_sales").select("date")
    return {
        "stores": clean_from_source(spark, source_dir, "stores"),
        "transactions": clean_from_source(spark, source_dir, "daily_transactions"),
        "oil_daily": materialize(daily_oil_filled(sales_dates, clean_from_source(spark, source_dir, "oil_prices"))),
        "holidays": materialize(holiday_per_date(clean_from_source(spark, source_dir, "holiday_events"))),
    }


def wide_append_stream(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean and widen every sales row not processed yet, append it to the
    wide table at ``out_path``, and return the wide table so far."""
    lk = wide_lookups(spark, source_dir)
    sales = clean_table(read_sales_stream(spark, source_dir, max_files_per_trigger), "store_sales")
    wide = widen(sales, lk["stores"], lk["transactions"], lk["oil_daily"], lk["holidays"])
    query = (
        wide.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _wait(query)
    return spark.read.parquet(out_path)


# ---------------------------------------------------------- running totals


def _upsert_batches(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Replaying a batch rewrites the same folder: exactly once.
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return write


def current_totals(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame:
    """Each group's latest emitted row across all batches."""
    changes = spark.read.parquet(out_path)
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _run_totals(agg: DataFrame, out_path: str, checkpoint: str) -> None:
    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_upsert_batches(out_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _wait(query)


def _total_sales() -> Column:
    total = units_value("sales_units").cast("double") + F.col("sales_rest")
    return F.coalesce(total, F.lit(0.0)).alias("total_sales")


def daily_family_totals_stream(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep sales per (date, family) current as rows arrive; returns the
    totals after every available row has been processed."""
    raw = read_sales_stream(spark, source_dir, max_files_per_trigger)
    rows = raw.select(
        parse_date_strict("date", "store_sales.date").alias("date"), "family", "sales", "onpromotion"
    )
    agg = rows.groupBy("date", "family").agg(
        F.sum(to_units("sales")).alias("sales_units"),
        F.sum(to_rest("sales")).alias("sales_rest"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("onpromotion") > 0).cast("bigint").alias("promoted_rows"),
    )
    _run_totals(agg, out_path, checkpoint)
    cur = current_totals(spark, out_path, ["date", "family"])
    return cur.select(
        "date",
        "family",
        _total_sales(),
        "rows",
        "promoted_rows",
    )


def store_day_totals_stream(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per store-day sales, rows, distinct families and the day's
    receipt count current as rows arrive."""
    tx = (
        clean_from_source(spark, source_dir, "daily_transactions")
        .groupBy("date", "store_nbr")
        .agg(F.max("transactions").alias("transactions"))
    )
    raw = read_sales_stream(spark, source_dir, max_files_per_trigger)
    rows = raw.select(
        parse_date_strict("date", "store_sales.date").alias("date"), "store_nbr", "family", "sales"
    ).join(by_store_day(tx), ["date", "store_nbr"], "left")
    agg = rows.groupBy("date", "store_nbr").agg(
        F.sum(to_units("sales")).alias("sales_units"),
        F.sum(to_rest("sales")).alias("sales_rest"),
        F.count(F.lit(1)).alias("rows"),
        F.collect_set("family").alias("_families"),
        F.max("transactions").alias("transactions"),
    )
    _run_totals(agg, out_path, checkpoint)
    cur = current_totals(spark, out_path, ["date", "store_nbr"])
    return cur.select(
        "date",
        "store_nbr",
        _total_sales(),
        "rows",
        F.size("_families").cast("bigint").alias("families"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
    )

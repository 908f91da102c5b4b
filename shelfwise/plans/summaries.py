"""Small daily summaries of sales that answer questions about any period.

A summary holds counts and exact sums, a quantile sketch of line sales and a
distinct-count sketch of stores.  All merge, so months, years and the whole span
are answered without reading a sales line again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import year_month
from shelfwise.functions.numeric import to_rest, to_units, units_total

#: Size of the quantile sketches (ranks are right to about 0.4 %) and, as a power
#: of two, of the distinct-count sketches (about 0.8 %).
QUANTILE_SIZE, DISTINCT_LOG_SIZE = 800, 14


def day_summaries(lines: DataFrame) -> DataFrame:
    """One row per date and family of usable sales lines."""
    return lines.groupBy("date", "family").agg(
        F.count("*").alias("lines"),
        F.sum(to_units("sales")).alias("units"),
        F.sum(to_rest("sales")).alias("rest"),
        F.kll_sketch_agg_double("sales", QUANTILE_SIZE).alias("sales_sketch"),
        F.hll_sketch_agg("store_nbr", DISTINCT_LOG_SIZE).alias("store_sketch"),
    )


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Write summaries to the table at ``path``.  Dates among them replace the
    stored ones; other dates keep their files."""
    dealt = summaries.repartition("date")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def period_summaries(summaries: DataFrame) -> DataFrame:
    """``lines``, ``total_sales``, ``median_sales``, ``p95_sales`` and ``stores`` of
    each month (``yyyy-MM``), each year and the whole span (``all``), for every
    family and, with a null family, for all together."""
    merged = [
        F.sum("lines").alias("lines"),
        F.sum("rest").alias("rest"),
        F.kll_merge_agg_double("sales_sketch", QUANTILE_SIZE).alias("sales_sketch"),
        F.hll_union_agg("store_sketch").alias("store_sketch"),
    ]
    # Days are merged into months first, so that few sketches are copied.
    months = summaries.groupBy(year_month(F.col("date").cast("date")).alias("month"), "family").agg(units_total("units").alias("total"), *merged)
    period = F.explode(F.array("month", F.substring("month", 1, 4), F.lit("all"))).alias("period")
    periods = months.select(period, "family", "total", "lines", "rest", "sales_sketch", "store_sketch")
    found = periods.groupingSets([["period", "family"], ["period"]], "period", "family").agg(F.sum("total").alias("total"), *merged)
    quantiles = [F.kll_sketch_get_quantile_double("sales_sketch", F.lit(q)).alias(name) for q, name in ((0.5, "median_sales"), (0.95, "p95_sales"))]
    total_sales = (F.col("total").cast("double") + F.col("rest")).alias("total_sales")
    return found.select("period", "family", "lines", total_sales, *quantiles, F.hll_sketch_estimate("store_sketch").alias("stores"))

"""From the five extracts to clean tables and the wide table, as lazy plans."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.cleaning import clean_table
from shelfwise.operators.consolidation import consolidate
from shelfwise.schemas import DATASETS
from shelfwise.sources.extracts import read_extract


def clean_from_source(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """One clean table, read straight from its extract."""
    raw = read_extract(spark, source_dir, dataset, keep_order=dataset == "holiday_events")
    return clean_table(raw, dataset)


def clean_tables_from_source(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All five clean tables.  Their schema checks read file footers through
    small Spark jobs; the five are independent, so they run side by side."""
    with ThreadPoolExecutor(max_workers=len(DATASETS)) as pool:
        built = pool.map(lambda d: clean_from_source(spark, source_dir, d), DATASETS)
        return dict(zip(DATASETS, built))


def wide_from_clean(clean: dict[str, DataFrame]) -> DataFrame:
    return consolidate(
        clean["store_sales"],
        clean["stores"],
        clean["daily_transactions"],
        clean["oil_prices"],
        clean["holiday_events"],
    )


def wide_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table as one lazy plan over the extracts."""
    return wide_from_clean(clean_tables_from_source(spark, source_dir))

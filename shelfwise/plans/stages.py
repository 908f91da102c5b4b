"""The flow's stages: land, profile, clean and consolidate, each writing its
output as a whole table under a workspace folder.

Every stage reads its inputs from the tables the previous stage wrote (or
from the extracts for landing), writes a new complete version of its own
table, and can be rerun at any time: a rerun writes the next version, so it
never appends to or half-replaces an earlier one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import ORDER_COLUMNS, clean_table
from shelfwise.operators.consolidation import consolidate
from shelfwise.operators.profiling import null_percentages, profile
from shelfwise.schemas import CLEAN_SPECS, DATASETS, source_schema
from shelfwise.sources.extracts import (
    check_schema,
    found_schema,
    locate_extract,
    read_extract,
    read_parquet_extract,
)
from shelfwise.sources.profile_store import read_profiles, upsert_profiles
from shelfwise.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

#: Extracts whose stored row order later steps rely on.
ORDERED = ("holiday_events",)


@dataclass(frozen=True)
class Workspace:
    """Where one flow keeps its stage tables, profiles and report."""

    root: str

    def raw(self, dataset: str) -> str:
        return f"{self.root}/raw/{dataset}"

    def clean(self, dataset: str) -> str:
        return f"{self.root}/clean/{dataset}"

    @property
    def wide(self) -> str:
        return f"{self.root}/wide"

    @property
    def null_audit(self) -> str:
        return f"{self.root}/wide_null_audit"

    @property
    def profiles(self) -> str:
        return f"{self.root}/profiles"

    @property
    def report(self) -> str:
        return f"{self.root}/report"

    @property
    def rollups(self) -> str:
        return f"{self.root}/rollups"


# ------------------------------------------------------------------ landing


def check_extract_schemas(spark: SparkSession, source_dir: str, datasets=DATASETS) -> None:
    """Fail before anything is written when an extract's columns differ
    from its declared schema (missing, extra, renamed, retyped or moved)."""
    for d in datasets:
        path, fmt = locate_extract(spark, source_dir, d)
        check_schema(found_schema(spark, path, fmt, d), source_schema(d), d)


def land_extract(spark: SparkSession, source_dir: str, dataset: str, ws: Workspace) -> str:
    """Write one extract unchanged as its raw table.

    For an extract whose row order matters, rows are range partitioned and
    sorted on their stored position before writing, so the part files hold
    them in the original order.
    """
    keep = dataset in ORDERED
    df = read_extract(spark, source_dir, dataset, keep_order=keep)
    if keep:
        order = [F.col(c) for c in ORDER_COLUMNS]
        df = df.repartitionByRange(*order).sortWithinPartitions(*order).drop(*ORDER_COLUMNS)
    return write_table(df, ws.raw(dataset))


def read_raw(spark: SparkSession, ws: Workspace, dataset: str) -> DataFrame:
    from shelfwise.sources.tables import latest_version

    path = latest_version(spark, ws.raw(dataset))
    if path is None:
        raise FileNotFoundError(f"raw table {dataset} has not been landed")
    return read_parquet_extract(spark, path, dataset, keep_order=dataset in ORDERED)


def table_counts(spark: SparkSession, paths: dict[str, str], stage: str | None = None) -> DataFrame:
    """``dataset, rows, columns`` (and ``stage``) of written tables."""
    parts = []
    for name, path in paths.items():
        t = read_table(spark, path)
        row = t.agg(
            F.lit(name).alias("dataset"),
            F.count(F.lit(1)).alias("rows"),
            F.lit(len(t.columns)).cast("int").alias("columns"),
        )
        if stage is not None:
            row = row.select(F.lit(stage).alias("stage"), "*")
        parts.append(row)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_raw_extracts(spark: SparkSession, source_dir: str, ws: Workspace) -> DataFrame:
    """Check all five extracts' schemas, then land each as a raw table.
    Returns rows and columns of each landed table."""
    check_extract_schemas(spark, source_dir)
    for d in DATASETS:
        land_extract(spark, source_dir, d, ws)
    return table_counts(spark, {d: ws.raw(d) for d in DATASETS})


def landed_content(spark: SparkSession, ws: Workspace) -> DataFrame:
    """What each landed table holds: rows, columns, nulls and characters of
    text, to compare with the source's own figures."""
    parts = []
    for d in DATASETS:
        table = read_table(spark, ws.raw(d))
        text = [F.coalesce(F.sum(F.length(F.col(f.name))), F.lit(0)) for f in table.schema if f.dataType.simpleString() == "string"]
        nulls = [F.count_if(F.col(c).isNull()) for c in table.columns]
        parts.append(
            table.agg(
                F.lit(d).alias("dataset"),
                F.count(F.lit(1)).alias("rows"),
                F.lit(len(table.columns)).cast("int").alias("columns"),
                sum(nulls[1:], nulls[0]).cast("bigint").alias("null_values"),
                sum(text[1:], text[0] if text else F.lit(0)).cast("bigint").alias("text_chars"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- profiling


def raw_profile(raw: DataFrame, dataset: str) -> DataFrame:
    date_col = None if dataset in ("stores", "oil_prices") else "date"
    return profile(raw, "raw", dataset, date_col)


def clean_profile(clean: DataFrame, dataset: str) -> DataFrame:
    date_col = CLEAN_SPECS[dataset].date_column
    return profile(clean, "clean", dataset, date_col)


def record_raw_profiles(spark: SparkSession, raw: dict[str, DataFrame], store: str) -> DataFrame:
    """Profile raw tables and replace their raw records in the store."""
    batch = None
    for d, df in raw.items():
        p = raw_profile(df.select(*source_schema(d).fieldNames()), d)
        batch = p if batch is None else batch.unionByName(p)
    upsert_profiles(batch, store)
    return read_profiles(spark, store).where(F.col("stage") == "raw")


def record_clean_profiles(spark: SparkSession, clean: dict[str, DataFrame], store: str) -> DataFrame:
    batch = None
    for d, df in clean.items():
        p = clean_profile(df, d)
        batch = p if batch is None else batch.unionByName(p)
    upsert_profiles(batch, store)
    return read_profiles(spark, store).where(F.col("stage") == "clean")


# ----------------------------------------------------------------- cleaning


def clean_dataset(spark: SparkSession, raw: DataFrame, dataset: str, ws: Workspace) -> DataFrame:
    """Clean one raw table, write it whole and record its clean profile.

    A bad date or a missing column fails the job before the write
    commits, so the previous clean table stays in force.
    """
    write_table(clean_table(raw, dataset), ws.clean(dataset))
    written = read_table(spark, ws.clean(dataset))
    upsert_profiles(clean_profile(written, dataset), ws.profiles)
    return written


# ------------------------------------------------------------ consolidation


#: Folder column of the written wide table.
MONTH = "sales_month"


def read_wide(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The written wide table.  It has a folder for each month, so readers of a
    period skip the files of other months by their dates."""
    return read_table(spark, ws.wide).drop(MONTH)


def read_clean(spark: SparkSession, ws: Workspace) -> dict[str, DataFrame]:
    return {d: read_table(spark, ws.clean(d)) for d in DATASETS}


def consolidate_stage(spark: SparkSession, ws: Workspace, clean: dict[str, DataFrame] | None = None) -> DataFrame:
    """Join the clean tables into the wide table, write it whole, and write
    its null audit beside it.  Returns the written wide table."""
    clean = clean or read_clean(spark, ws)
    wide = consolidate(
        clean["store_sales"], clean["stores"], clean["daily_transactions"],
        clean["oil_prices"], clean["holiday_events"], folder=(MONTH, F.trunc("date", "month")),
    )
    write_table(wide, ws.wide, partition_by=[MONTH])
    written = read_wide(spark, ws)
    write_table(null_percentages(written).coalesce(1), ws.null_audit)
    for row in read_table(spark, ws.null_audit).collect():
        log.info("wide null share %s: %s%%", row["column_name"], row["null_pct"])
    return written

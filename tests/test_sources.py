"""Reading extracts: CSV and Parquet give the same rows, a CSV header that
differs from the declared one fails, stage tables are replaced whole, and
the holiday calendar keeps its stored order through landing."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.plans.stages import Workspace, land_extract, read_raw
from shelfwise.schemas import DATASETS
from shelfwise.sources.extracts import read_extract
from shelfwise.sources.tables import read_table, write_table


def test_csv_and_parquet_extracts_agree(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    for d in DATASETS:
        parquet = read_extract(spark, src, d)
        (
            parquet.write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{scratch}/{d}.csv")
        )
        from_csv = read_extract(spark, scratch, d)
        assert from_csv.schema == parquet.schema
        assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, parquet.collect()))


def test_csv_header_must_match(spark, scratch):
    with open(f"{scratch}/oil_prices.csv", "w") as fh:
        fh.write("dcoilwtico,date\n1.0,2015-01-01\n")
    with pytest.raises(Exception):
        read_extract(spark, scratch, "oil_prices").collect()


def test_table_versions_replace_whole(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.range(5), path)
    write_table(spark.range(3), path)
    assert read_table(spark, path).count() == 3


def test_landing_keeps_holiday_order(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.01")
    ws = Workspace(f"{scratch}/ws")
    land_extract(spark, src, "holiday_events", ws)
    landed = read_raw(spark, ws, "holiday_events")
    order = [F.col(c) for c in ("_src_file", "_src_block", "_src_row")]
    got = [tuple(r)[:6] for r in landed.orderBy(*order).collect()]
    original = [tuple(r) for r in spark.read.parquet(f"{src}/holiday_events.parquet").collect()]
    assert got == original

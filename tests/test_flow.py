"""The whole flow: it takes up a stopped run, and notices new extracts."""

import pytest

from builders import day, holiday, sale, write_extracts
from shelfwise.plans.stages import Workspace, check_extract_schemas, ingest_raw_extracts
from shelfwise.sources import fs
from shelfwise.sources.extracts import SchemaMismatchError


def _extracts(spark, folder, n_sales):
    return write_extracts(
        spark, folder,
        sales=[sale(i, day(i)) for i in range(1, n_sales + 1)],
        stores=[(1, "C", "S", "A", 1)],
        transactions=[(day(1), 1, 5)],
        oil=[(day(1), 10.0)],
        holidays=[holiday(day(1))],
    )


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_a_bad_csv_header_fails_before_anything_is_written(spark, scratch):
    src = _extracts(spark, f"{scratch}/src", 2)
    folder, ws = f"{scratch}/csv", Workspace(f"{scratch}/ws")
    for name in ("store_sales", "stores", "daily_transactions", "oil_prices", "holiday_events"):
        table = spark.read.parquet(f"{src}/{name}.parquet")
        # A renamed column, made up for the test, in the last extract.
        table = table.withColumnRenamed("locale", "region") if name == "holiday_events" else table
        table.coalesce(1).write.option("header", True).csv(f"{folder}/{name}.csv")
    with pytest.raises(SchemaMismatchError):
        ingest_raw_extracts(spark, folder, ws)
    assert not fs.exists(spark, ws.root)
    check_extract_schemas(spark, folder, ["store_sales", "stores", "daily_transactions", "oil_prices"])

"""Deliveries change the stored tables as a rebuild over the updated lines would,
write only the days they touch, and may be stopped and repeated."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from builders import day, sale, write_extracts
from shelfwise.plans.wide import clean_from_source, wide_from_source
from shelfwise.schemas import source_schema
from shelfwise.streaming.deliveries import SalesStore, apply_deliveries


def _deliver(spark, folder, rows, n):
    frame = spark.createDataFrame(rows, source_schema("sales_deliveries"))
    frame.coalesce(1).write.parquet(f"{folder}/sales_deliveries/part-{n}")
    # The stream watches one folder of files.
    part = next(f for f in os.listdir(f"{folder}/sales_deliveries/part-{n}") if f.endswith(".parquet"))
    os.rename(f"{folder}/sales_deliveries/part-{n}/{part}", f"{folder}/sales_deliveries/{n}.parquet")


SALES = [sale(1, day(1), 1, "A", 1.0), sale(1, day(1), 1, "A", 1.0), sale(2, day(2), 1, "A", 2.0), sale(3, day(4), 2, "B", 3.0), sale(4, day(6), 1, "A", 4.0)]
FIRST = [
    ("2015-03-10", *sale(5, day(8), 1, "A", 5.0)),
    ("2015-03-10", *sale(5, day(8), 1, "A", 5.0)),
    ("2015-03-10", *sale(2, day(2), 1, "A", None, None)),
    # A first sale on day 3, whose quote day 4 now carries on.
    ("2015-03-10", *sale(6, day(3), 2, "A", 6.0)),
]
SECOND = [("2015-03-11", *sale(5, day(9), 2, "A", 50.0)), ("2015-03-11", *sale(4, day(6), 1, "A", 4.5))]


@pytest.fixture()
def source(spark, scratch):
    src = write_extracts(
        spark, scratch, sales=SALES, stores=[(1, "C", "S", "A", 1), (2, "D", "S", "B", 2), (2, "D", "S", "B", 2)],
        transactions=[(day(1), 1, 5), (day(3), 2, 7), (day(8), 1, 9)], oil=[(day(1), 10.0), (day(3), 30.0), (day(6), 60.0)],
        holidays=[(day(3), "Holiday", "National", "Country", "event", False)],
    )  # fmt: off
    os.makedirs(f"{src}/sales_deliveries")
    return src


def _rebuilt(spark, scratch, source, lines):
    """The wide table made anew of the lines that should be left."""
    folder = f"{scratch}/rebuilt"
    spark.createDataFrame(lines, source_schema("store_sales")).write.parquet(f"{folder}/store_sales.parquet")
    for name in ("stores", "daily_transactions", "oil_prices", "holiday_events"):
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    return sorted(map(repr, wide_from_source(spark, folder).collect()))


def test_deliveries_equal_a_rebuild(spark, scratch, source):
    store = SalesStore(spark, source, f"{scratch}/tables")
    first = store.load(clean_from_source(spark, source, "store_sales"))
    _deliver(spark, source, FIRST, 1)
    apply_deliveries(store, source, f"{scratch}/checkpoint")
    second = store.tables.state()
    kept = {d for d, folder in second.days["wide"].items() if first.days["wide"].get(d) == folder}
    assert kept == {day(1), day(6)}  # Day 4 has a new oil price.
    _deliver(spark, source, SECOND, 2)
    apply_deliveries(store, source, f"{scratch}/checkpoint")
    left = [SALES[0], sale(2, day(2), 1, "A", None, None), SALES[3], sale(6, day(3), 2, "A", 6.0), SECOND[0][1:], SECOND[1][1:]]
    assert sorted(map(repr, store.wide().collect())) == _rebuilt(spark, scratch, source, left)
    assert day(8) not in store.tables.state().days["wide"]
    # Earlier states stay.
    assert store.tables.read("sales", store.tables.state(1)).count() == 4

    # The last delivery may come again, and an older one is left out.
    before = sorted(map(repr, store.wide().collect()))
    for rows in (SECOND, FIRST):
        store.apply(spark.createDataFrame(rows, source_schema("sales_deliveries")).withColumn("date", F.col("date").cast("date")))
    assert sorted(map(repr, store.wide().collect())) == before


def test_a_stopped_run_goes_on(spark, scratch, source, monkeypatch):
    store = SalesStore(spark, source, f"{scratch}/tables")
    store.load(clean_from_source(spark, source, "store_sales"))
    _deliver(spark, source, FIRST + SECOND, 1)
    publish, calls = store.tables.publish, []

    def stopped(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return publish(*args)

    monkeypatch.setattr(store.tables, "publish", stopped)
    with pytest.raises(Exception, match="stopped"):
        apply_deliveries(store, source, f"{scratch}/checkpoint")
    assert store.tables.state().change == "2015-03-10"
    apply_deliveries(store, source, f"{scratch}/checkpoint")
    assert {r.id: (r.date, r.sales) for r in store.sales().collect()}[5] == (datetime.date(2015, 3, 10), 50.0)
    assert store.sales().count() == 6


def test_a_bad_date_leaves_the_tables_as_they_were(spark, scratch, source):
    store = SalesStore(spark, source, f"{scratch}/tables")
    before = store.load(clean_from_source(spark, source, "store_sales"))
    _deliver(spark, source, [("2015-03-10", *sale(7, "2015-02-30"))], 1)
    with pytest.raises(Exception, match="bad store_sales.date text"):
        apply_deliveries(store, source, f"{scratch}/checkpoint")
    assert store.tables.state() == before


def test_all_deliveries_equal_the_updated_extract(spark, data_dir):
    """On the sample tables, against SQL over the lines that should be left."""
    import duckdb

    from compare import TABLES, diff_rows
    from shelfwise.plans.jobs import apply_sales_deliveries
    from shelfwise.plans.reference_sql import reference_sql

    source = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for table in TABLES[1:]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}/{table}.parquet')")
    columns = "id, date, store_nbr, family, sales, onpromotion"
    con.execute(
        f"""CREATE TABLE store_sales AS SELECT {columns} FROM (
            SELECT '' AS delivery_date, {columns} FROM read_parquet('{source}/store_sales.parquet')
            UNION ALL SELECT delivery_date, {columns} FROM read_parquet('{source}/sales_deliveries.parquet')
        ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_date DESC) = 1"""
    )
    found = con.execute(reference_sql("consolidate_wide"))
    columns, expected = [c[0] for c in found.description], found.fetchall()
    df = apply_sales_deliveries(spark, source)
    assert diff_rows(df.columns, [tuple(r) for r in df.collect()], columns, expected) == []

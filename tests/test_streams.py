"""Streams: a restart picks up only new files, the end state equals the
batch answer, and replaying with nothing new changes nothing."""

import os

from builders import day, sale, write_extracts
from shelfwise.plans.wide import wide_from_source
from shelfwise.streaming.sales_stream import (
    daily_family_totals_stream,
    store_day_totals_stream,
    wide_append_stream,
)


def _add_sales_file(spark, folder, rows, n):
    """Drop one new Parquet file of sales rows into the watched folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema(
        [("id", pa.int64()), ("date", pa.string()), ("store_nbr", pa.int64()),
         ("family", pa.string()), ("sales", pa.float64()), ("onpromotion", pa.int64())]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, f"{folder}/store_sales/part-{n:03d}.parquet")


def _source(spark, scratch):
    src = write_extracts(
        spark, scratch,
        stores=[(1, "C", "S", "A", 1), (2, "D", "S", "B", 2)],
        transactions=[(day(1), 1, 5), (day(2), 2, 7)],
        oil=[(day(1), 10.0)],
        holidays=[("2015-03-03", "Holiday", "National", "Country", "event", False)],
        skip=("store_sales",),
    )
    os.makedirs(f"{src}/store_sales")
    return src


FIRST = [sale(1, day(1), 1, "A", 2.5, 1), sale(2, day(1), 1, "B", None, 0), sale(3, day(2), 2, "A", 4.0, 0)]
# Includes an exact copy of a row and a late row for an old date.
SECOND = [sale(3, day(2), 2, "A", 4.0, 0), sale(4, day(1), 2, "A", 1.25, 2), sale(5, day(3), 1, "a ", 7.0, 0)]


def test_wide_append_resumes_without_loss_or_repeat(spark, scratch):
    src = _source(spark, scratch)
    out, ck = f"{scratch}/wide_out", f"{scratch}/wide_ck"
    _add_sales_file(spark, src, FIRST, 1)
    first = wide_append_stream(spark, src, out, ck).count()
    assert first == 3
    _add_sales_file(spark, src, SECOND, 2)
    streamed = wide_append_stream(spark, src, out, ck)
    batch = wide_from_source(spark, src)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    again = wide_append_stream(spark, src, out, ck)
    assert again.count() == 6


def test_a_quote_of_a_later_date_reaches_its_rows(spark, scratch):
    src = write_extracts(spark, scratch, oil=[(day(1), 10.0), (day(2), 20.0)], skip=("store_sales",))
    os.makedirs(f"{src}/store_sales")
    out, ck = f"{scratch}/wide_out", f"{scratch}/wide_ck"
    _add_sales_file(spark, src, [sale(1, day(1)), sale(2, day(4))], 1)
    assert {r.id: r.oil_price for r in wide_append_stream(spark, src, out, ck).collect()} == {1: 10.0, 2: 10.0}
    _add_sales_file(spark, src, [sale(3, day(2))], 2)
    # The row of day 4 was loaded before day 2 was known, and is not altered.
    streamed = {r.id: r.oil_price for r in wide_append_stream(spark, src, out, ck).collect()}
    assert streamed == {1: 10.0, 2: 10.0, 3: 20.0}
    assert {r.id: r.oil_price for r in wide_from_source(spark, src).collect()} == {1: 10.0, 2: 20.0, 3: 20.0}


def test_running_totals_equal_batch_grouping(spark, scratch):
    src = _source(spark, scratch)
    _add_sales_file(spark, src, FIRST, 1)
    daily_family_totals_stream(spark, src, f"{scratch}/fam", f"{scratch}/fam_ck")
    store_day_totals_stream(spark, src, f"{scratch}/sd", f"{scratch}/sd_ck")
    _add_sales_file(spark, src, SECOND, 2)
    fam = daily_family_totals_stream(spark, src, f"{scratch}/fam", f"{scratch}/fam_ck")
    got = {(r.date.isoformat(), r.family): (r.total_sales, r.rows, r.promoted_rows) for r in fam.collect()}
    assert got == {
        (day(1), "A"): (3.75, 2, 2),
        (day(1), "B"): (0.0, 1, 0),
        (day(2), "A"): (8.0, 2, 0),
        (day(3), "a "): (7.0, 1, 0),
    }
    sd = store_day_totals_stream(spark, src, f"{scratch}/sd", f"{scratch}/sd_ck")
    got = {(r.date.isoformat(), r.store_nbr): (r.total_sales, r.rows, r.families, r.transactions) for r in sd.collect()}
    assert got == {
        (day(1), 1): (2.5, 2, 2, 5),
        (day(1), 2): (1.25, 1, 1, 0),
        (day(2), 2): (8.0, 2, 1, 7),
        (day(3), 1): (7.0, 1, 1, 0),
    }

"""Totals close in time, late lines become corrections, and a stop loses nothing."""

import os

import pytest

from builders import day, sale, write_extracts
from shelfwise.schemas import source_schema
from shelfwise.streaming.live_totals import LiveTotals, follow_deliveries

SALES = [sale(1, day(1), 1, "A", 1.0), sale(1, day(1), 1, "A", 1.0), sale(2, day(9), 1, "A", 2.0), sale(3, day(9), 2, "A", None)]
# Ids 2 and 4 change twice; id 1 moves from a closed day to an open one.
FIRST = [(day(10), *sale(2, day(9), 1, "A", 2.5)), (day(10), *sale(4, day(2), 1, "B", 4.0)), (day(10), *sale(4, day(2), 1, "B", 4.0))]
SECOND = [(day(11), *sale(1, day(10), 1, "A", 7.0)), (day(11), *sale(4, day(2), 1, "B", 4.25))]
THIRD = [(day(17), *sale(2, day(9), 2, "A", 3.0))]


def _deliver(spark, source, n, rows):
    folder = f"{source}/parts-{n}"
    spark.createDataFrame(rows, source_schema("sales_deliveries")).coalesce(1).write.parquet(folder)
    part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    os.rename(f"{folder}/{part}", f"{source}/sales_deliveries/{n}.parquet")


def _results(live):
    totals = {(r.date.isoformat(), r.store_nbr): (r.lines, r.sales) for r in live.totals().collect()}
    late = {(r.delivery_date.isoformat(), r.date.isoformat(), r.store_nbr): (r.lines, r.sales) for r in live.corrections().collect()}
    return totals, late


EXPECTED = (
    {(day(1), 1): (1, 1.0), (day(9), 1): (1, 2.5), (day(9), 2): (1, 0.0), (day(10), 1): (1, 7.0)},
    {
        (day(10), day(2), 1): (1, 4.0),
        (day(11), day(2), 1): (0, 0.25),
        (day(11), day(1), 1): (-1, -1.0),
        (day(17), day(9), 1): (-1, -2.5),
        (day(17), day(9), 2): (1, 3.0),
    },
)


@pytest.fixture()
def source(spark, scratch):
    os.makedirs(f"{scratch}/sales_deliveries")
    return write_extracts(spark, scratch, sales=SALES)


def test_deliveries_one_by_one_or_together(spark, scratch, source):
    live = LiveTotals(spark, source, f"{scratch}/a")
    live.load()
    assert _results(live) == ({(day(1), 1): (1, 1.0), (day(9), 1): (1, 2.0), (day(9), 2): (1, 0.0)}, {})
    # The second delivery comes in two parts that share a line.
    for n, rows in enumerate((FIRST, SECOND, SECOND[1:], THIRD)):
        _deliver(spark, source, n, rows)
        follow_deliveries(live, source, f"{scratch}/a-checkpoint")
    assert _results(live) == EXPECTED
    # Only days that can still change are remembered.
    assert {r.date.isoformat() for r in spark.read.parquet(f"{scratch}/a/open/step=4").collect()} == {day(10)}
    together = LiveTotals(spark, source, f"{scratch}/b")
    follow_deliveries(together, source, f"{scratch}/b-checkpoint")
    assert _results(together) == EXPECTED


def test_a_stopped_run_goes_on(spark, scratch, source, monkeypatch):
    live = LiveTotals(spark, source, f"{scratch}/a")
    _deliver(spark, source, 0, FIRST)
    follow_deliveries(live, source, f"{scratch}/checkpoint")
    _deliver(spark, source, 1, SECOND + THIRD)
    changes, before = live._changes, _results(live)

    def stopped(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(live, "_changes", stopped)
    with pytest.raises(Exception, match="stopped"):
        follow_deliveries(live, source, f"{scratch}/checkpoint")
    assert _results(live) == before
    monkeypatch.setattr(live, "_changes", changes)
    follow_deliveries(live, source, f"{scratch}/checkpoint")
    assert _results(live) == EXPECTED


def test_a_bad_date_stops_the_stream(spark, scratch, source):
    _deliver(spark, source, 0, [(day(10), *sale(7, "2015-02-30"))])
    live = LiveTotals(spark, source, f"{scratch}/a")
    with pytest.raises(Exception, match="bad store_sales.date text"):
        follow_deliveries(live, source, f"{scratch}/checkpoint")
    assert live.totals().count() == 3

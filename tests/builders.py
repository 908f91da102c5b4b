"""Small extracts built inside a test, written as Parquet in the five
extracts' declared schemas."""

from __future__ import annotations

import datetime

from shelfwise.schemas import source_schema

D0 = datetime.date(2015, 3, 2)


def day(n: int) -> str:
    """``yyyy-MM-dd`` text of the n-th consecutive day (d1 is the first)."""
    return (D0 + datetime.timedelta(days=n - 1)).isoformat()


def write_extracts(
    spark, folder, sales=(), stores=(), transactions=(), oil=(), holidays=(), skip=()
):
    tables = {
        "store_sales": sales,
        "stores": stores,
        "daily_transactions": transactions,
        "oil_prices": oil,
        "holiday_events": holidays,
    }
    for name, rows in tables.items():
        if name in skip:
            continue
        (
            spark.createDataFrame(list(rows), source_schema(name))
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{folder}/{name}.parquet")
        )
    return folder


def sale(i, d, store=1, family="A", sales=1.0, promo=0):
    return (i, d, store, family, sales, promo)


def holiday(d, type_="Holiday", locale="National", name="Country", desc="event", transferred=False):
    return (d, type_, locale, name, desc, transferred)

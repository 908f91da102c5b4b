"""Declared schemas of the five extracts, their cleaning specs and the wide
table's column order."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

#: Extract names, in the order the flow lists them.
DATASETS = ("store_sales", "stores", "daily_transactions", "oil_prices", "holiday_events")

#: Source columns of each extract, with their names, order and types as the
#: source files carry them.  Dates are ``yyyy-MM-dd`` text until cleaning.
#: ``sales_deliveries`` holds sales lines that arrive after the extract.
SOURCE_DDL = {
    "store_sales": "id bigint, date string, store_nbr bigint, family string, sales double, onpromotion bigint",
    "stores": "store_nbr bigint, city string, state string, type string, cluster bigint",
    "daily_transactions": "date string, store_nbr bigint, transactions bigint",
    "oil_prices": "date string, dcoilwtico double",
    "holiday_events": "date string, type string, locale string, locale_name string, description string, transferred boolean",
    "sales_deliveries": "delivery_date string, id bigint, date string, store_nbr bigint, family string, sales double, onpromotion bigint",
}


def source_schema(dataset: str) -> StructType:
    return StructType.fromDDL(SOURCE_DDL[dataset])


@dataclass(frozen=True)
class CleanSpec:
    """How one extract becomes a clean table."""

    dataset: str
    renames: dict[str, str] = field(default_factory=dict)
    date_column: str | None = "date"
    #: Column whose nulls are filled with the exact column median.
    median_fill: str | None = None
    #: Add ``seq``, the row's 0-based position in the stored order.
    add_seq: bool = False


CLEAN_SPECS = {
    "store_sales": CleanSpec("store_sales"),
    "stores": CleanSpec("stores", renames={"type": "store_type"}, date_column=None),
    "daily_transactions": CleanSpec("daily_transactions"),
    "oil_prices": CleanSpec(
        "oil_prices", renames={"dcoilwtico": "oil_price"}, median_fill="oil_price"
    ),
    "holiday_events": CleanSpec(
        "holiday_events", renames={"type": "holiday_type"}, add_seq=True
    ),
}

#: Columns of the wide table, in order: sales, then store, transactions,
#: oil and holiday attributes, as the four left joins add them.
WIDE_COLUMNS = (
    "id", "date", "store_nbr", "family", "sales", "onpromotion",
    "city", "state", "store_type", "cluster",
    "transactions", "oil_price",
    "holiday_type", "locale", "locale_name", "description", "transferred",
)

WIDE_DDL = (
    "id bigint, date date, store_nbr bigint, family string, sales double, onpromotion bigint, "
    "city string, state string, store_type string, cluster bigint, "
    "transactions bigint, oil_price double, "
    "holiday_type string, locale string, locale_name string, description string, transferred boolean"
)

#: Values the wide table puts in place of a missing holiday match.
NO_HOLIDAY_FILL = {
    "holiday_type": "Non-holiday",
    "locale": "Not applicable",
    "locale_name": "Not applicable",
    "description": "No event",
    "transferred": False,
}

#: Labels the national-holiday rule tests.
NATIONAL_LOCALE = "National"
WORK_DAY_TYPE = "Work Day"

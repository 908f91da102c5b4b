"""Plain-SQL statements of what the queries return, for cross-checking.

Each ``sql/<query>.sql`` states one query's result over the five extracts
(registered as tables under their own names) in standard SQL; the shared
``sql/wide_table.sql`` states the wide table they all start from, and
``sql/curated_lines.sql`` the curated sales lines that some start from.  Tests
run them on an independent engine and compare with the Spark plans.
"""

from __future__ import annotations

from importlib import resources

SHARED = ("wide_table", "curated_lines")
FROM_CURATED = ("curated_sales", "sales_outliers", "monthly_seasonality", "local_holiday_impact", "dashboard_cube", "families_sold_together")


def _read(name: str) -> str:
    return resources.files("shelfwise.plans").joinpath("sql", f"{name}.sql").read_text(
        encoding="utf-8"
    )


def available() -> list[str]:
    folder = resources.files("shelfwise.plans").joinpath("sql")
    return sorted(
        p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] not in SHARED
    )


def reference_sql(name: str) -> str:
    """The complete statement for query ``name``."""
    parts = ["wide_table", *["curated_lines"] * (name in FROM_CURATED), name]
    return "\n".join(map(_read, parts))

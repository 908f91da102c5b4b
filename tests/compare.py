"""Compare a Spark result with a SQL statement run in DuckDB over the same
Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("store_sales", "stores", "daily_transactions", "oil_prices", "holiday_events", "sales_deliveries")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET threads TO 1")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, datetime.datetime):
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, f"{float(v):.6e}") for v in row)


def close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def diff_rows(spark_cols, spark_rows, duck_cols, duck_rows_, limit=5) -> list[str]:
    """Differences between two result sets, ignoring row order."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    if len(spark_rows) != len(duck_rows_):
        problems.append(f"row counts differ: {len(spark_rows)} vs {len(duck_rows_)}")
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows_), key=_key)
    for ra, rb in zip(a, b):
        if not all(close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != sql {rb}")
            if len(problems) >= limit:
                break
    return problems

"""Cleaning: rename to clean names, parse dates, fill oil gaps, number the
holiday calendar's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_date_strict
from shelfwise.operators.ranking import with_stored_position
from shelfwise.schemas import CLEAN_SPECS, CleanSpec, source_schema

#: Hidden columns that carry a row's stored position (see
#: :func:`shelfwise.sources.extracts.read_extract`).
ORDER_COLUMNS = ("_src_file", "_src_block", "_src_row")


class MissingColumnError(ValueError):
    """A source column that cleaning needs is absent."""


def require_columns(df: DataFrame, columns, dataset: str) -> None:
    """Fail when any of ``columns`` is missing; names compare exactly."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{dataset}: missing source columns {missing}")


def rename_columns(df: DataFrame, mapping: dict[str, str], dataset: str) -> DataFrame:
    """Rename by mapping; every old name must exist.  Other columns pass."""
    require_columns(df, mapping.keys(), dataset)
    return df.withColumnsRenamed(mapping)


def impute_median(df: DataFrame, column: str) -> DataFrame:
    """Replace nulls in ``column`` with the exact median of its non-null
    values (mean of the two middle values for an even count).

    The median is a scalar subquery, evaluated once and shipped to every
    task.  Spark's exact ``median`` keeps the column's distinct values in
    the final task; this is used for the oil price, one quote per weekday,
    whose size the calendar bounds.
    """
    median = df.agg(F.median(column)).scalar()
    return df.withColumn(column, F.coalesce(F.col(column), median))


def add_stored_seq(df: DataFrame, name: str = "seq") -> DataFrame:
    """Number rows 0.. in the order the source stored them."""
    require_columns(df, ORDER_COLUMNS, "stored order")
    return with_stored_position(df, *ORDER_COLUMNS, name=name, start=0)


def clean_table(raw: DataFrame, spec: CleanSpec | str) -> DataFrame:
    """Turn a raw extract into its clean table.

    No row is dropped, deduplicated, trimmed or recased.  A missing source
    column or a date text that names no calendar day fails the job.
    """
    if isinstance(spec, str):
        spec = CLEAN_SPECS[spec]
    source_cols = [f.name for f in source_schema(spec.dataset).fields]
    require_columns(raw, source_cols, spec.dataset)
    df = rename_columns(raw, spec.renames, spec.dataset)
    clean_cols = [spec.renames.get(c, c) for c in source_cols]
    if spec.date_column:
        df = df.withColumn(
            spec.date_column,
            parse_date_strict(spec.date_column, f"{spec.dataset}.{spec.date_column}"),
        )
    if spec.median_fill:
        df = impute_median(df, spec.median_fill)
    if spec.add_seq:
        df = add_stored_seq(df)
        clean_cols.append("seq")
    return df.select(*clean_cols)

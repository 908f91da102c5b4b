"""Profiles and column summaries of a table.

Both are built from aggregates that each task sums up before the shuffle, so a
group of copies that holds a large share of the rows costs no task more.  Nothing
is collected to the driver except one row per table or column.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

PROFILE_COLUMNS = (
    "stage", "dataset", "row_count", "column_count", "types", "null_counts",
    "duplicate_rows", "min_date", "max_date",
)

QUARTILES = (0.25, 0.5, 0.75)


def table_shape(df: DataFrame) -> DataFrame:
    """Rows and columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "columns", F.lit(len(df.columns)).cast("int")
    )


def schema_listing(df: DataFrame) -> list[tuple[str, int, str]]:
    """``(column, position, type)`` for every column; schema metadata only."""
    return [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, 1)]


def _stack_columns(df: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per column of ``df`` from a one-row frame holding its null
    count under each column name and the row count under ``_rows``."""
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(i).cast("int").alias("position"),
                        F.col(f"`{c}`").alias("null_count"),
                        F.col("_rows").alias("_rows"),
                    )
                    for i, c in enumerate(df.columns, 1)
                ]
            )
        )
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: its position and null count (NaN is not null)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).cast("bigint").alias(c) for c in df.columns],
    )
    return _stack_columns(df, counts).drop("_rows")


def null_percentages(df: DataFrame) -> DataFrame:
    """Null count and percentage of rows per column, from one pass; the
    percentage is null for an empty table."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).cast("bigint").alias(c) for c in df.columns],
    )
    stacked = _stack_columns(df, counts)
    return stacked.select(
        "column_name",
        "position",
        "null_count",
        F.when(
            F.col("_rows") > 0,
            F.col("null_count").cast("double") / F.col("_rows").cast("double") * F.lit(100.0),
        ).alias("null_pct"),
    )


def duplicate_rows(df: DataFrame) -> Column:
    """Scalar: rows that have at least one identical twin, originals
    included (rows a, a, a, b give 3).

    Rows are told apart by two 64-bit hashes with different seeds, so 16 bytes a
    row are shuffled, whatever its width.  Hashes pass over nulls, so each row's
    pattern of nulls is hashed, too."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    nulls = F.concat(*(F.when(c.isNull(), "1").otherwise("0") for c in columns))
    prints = df.select(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(F.lit("second"), *columns, nulls).alias("b"))
    groups = prints.groupBy("a", "b").agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint")
    ).scalar()


def profile(
    df: DataFrame, stage: str, dataset: str, date_column: str | None = "date"
) -> DataFrame:
    """A one-row profile record of a table.

    Counts and the date range are summed up inside each task; only the search for
    duplicates shuffles anything (see :func:`duplicate_rows`).  ``min_date``/``max_date`` are
    ``yyyy-MM-dd`` text; a text date column is compared as text, a date
    column as dates.  Tables without a date column get nulls.
    """
    cols = df.columns
    types = F.create_map(
        *[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))]
    )
    nulls = F.create_map(
        *[
            x
            for c in cols
            for x in (
                F.lit(c),
                F.count_if(F.col(f"`{c}`").isNull()).cast("bigint"),
            )
        ]
    )
    if date_column and date_column in cols:
        min_date = F.min(date_column).cast("string")
        max_date = F.max(date_column).cast("string")
    else:
        min_date = max_date = F.lit(None).cast("string")
    return df.agg(
        F.lit(stage).alias("stage"),
        F.lit(dataset).alias("dataset"),
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(cols)).cast("int").alias("column_count"),
        types.alias("types"),
        nulls.alias("null_counts"),
        duplicate_rows(df).alias("duplicate_rows"),
        min_date.alias("min_date"),
        max_date.alias("max_date"),
    )


# ------------------------------------------------------------- describe


def _is_numeric(dt) -> bool:
    return isinstance(dt, NumericType)


def _spelled(text: Column) -> Column:
    """A double's text without an exponent: its digits with the point moved."""
    sign = F.regexp_extract(text, "^-?", 0)
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?(\d+\.\d+)E", 1), r"\.0$|\.", "")
    shift = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
    padded = F.rpad(digits, F.greatest(shift + 1, F.length(digits)), "0")
    rest = F.substring(padded, shift + 2, F.length(padded))
    large = F.concat(F.substring(padded, F.lit(1), shift + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(text.contains("E"), F.concat(sign, F.when(shift < 0, small).otherwise(large))).otherwise(text)


def _text_of(c: Column, dt) -> Column:
    """Value as text: integers plainly, doubles in their shortest form that
    reads back the same (always with a decimal digit), booleans as
    true/false, dates as yyyy-MM-dd."""
    if isinstance(dt, (DoubleType, FloatType)):
        return _spelled(c.cast("string"))
    if isinstance(dt, (BooleanType, DateType, StringType)) or _is_numeric(dt):
        return c.cast("string")
    return c.cast("string")


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if _is_numeric(f.dataType)]


#: Accuracy of the approximate quantiles that bound the search for exact ones.
_ACCURACY = 10_000


def exact_quartiles(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Exact quartiles of every numeric column of every table, interpolated
    between the two nearest ranks (position ``p * (count - 1)``).

    Approximate quantiles just below and above each quartile bound a narrow
    band that is sure to hold both ranks.  Values below a band are only
    counted, and those in it are counted by value before the shuffle, so no
    column is sorted and a value shared by many rows costs one row a task.
    None when there is no number at all.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        parts = pool.map(lambda item: _table_quartiles(item[1], item[0]), tables.items())
        found = [part for part in parts if part is not None]
    return reduce(DataFrame.unionByName, found) if found else None


def _table_quartiles(df: DataFrame, dataset: str) -> DataFrame | None:
    values = {c: F.col(f"`{c}`").cast("double") for c in _numeric_columns(df)}
    if not values:
        return None
    n_values = df.agg(*(F.count(v).alias(c) for c, v in values.items())).first().asDict()

    def around(c: str) -> list[float]:
        margin = 2 / _ACCURACY + 2 / n_values[c]
        return [min(max(p, 0.0), 1.0) for q in QUARTILES for p in (q - margin, q + margin)]

    filled = [c for c in values if n_values[c]]
    if not filled:
        return None
    bounds = df.agg(*(F.percentile_approx(values[c], around(c), _ACCURACY).alias(c) for c in filled)).first()
    # Three bands for each column: a bounded list.
    bands = [(c, q, *bounds[c][2 * i : 2 * i + 2]) for c in filled for i, q in enumerate(QUARTILES)]
    below = df.agg(*(F.count_if(values[c] < F.lit(low)).alias(str(i)) for i, (c, _, low, _) in enumerate(bands))).first()

    def in_band(i: int, c: str, low: float, high: float) -> Column:
        found = F.struct(F.lit(i).alias("band"), values[c].alias("v"))
        return F.when(values[c].between(F.lit(low), F.lit(high)), found)

    inside = [in_band(i, c, low, high) for i, (c, _, low, high) in enumerate(bands)]
    wanted = df.sparkSession.createDataFrame(
        [(i, c, q, q * (n_values[c] - 1), int(below[i])) for i, (c, q, _, _) in enumerate(bands)],
        "band int, column_name string, p double, position double, below bigint",
    )
    found = df.select(F.explode(F.array_compact(F.array(*inside))).alias("x"))
    found = found.groupBy("x.band", "x.v").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(wanted), "band")
    # The window holds the distinct values of one band, not a column.
    up_to = F.col("below") + F.sum("n").over(Window.partitionBy("band").orderBy("v"))
    ranked = found.withColumn("end", up_to).withColumn("start", F.col("end") - F.col("n"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("start") <= rank) & (rank < F.col("end")), F.col("v")))

    share = F.first("position") - F.floor(F.first("position"))
    low, high = at(F.floor("position")), at(F.ceil("position"))
    quartile = ranked.groupBy("column_name", "p").agg((low + (high - low) * share).alias("q"))
    named = [F.max(F.when(F.col("p") == F.lit(q), F.col("q"))).alias(n) for q, n in zip(QUARTILES, ("q25", "median", "q75"))]
    return quartile.groupBy(F.lit(dataset).alias("dataset"), "column_name").agg(*named)


def _column_summaries(df: DataFrame, dataset: str, approx_accuracy: int | None) -> DataFrame:
    """One row per column: counts, mean, deviation, min and max as text,
    and approximate quartiles when ``approx_accuracy`` is given."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        num = _is_numeric(f.dataType)
        stats = [
            F.lit(f.name).alias("column_name"),
            F.count(c).alias("count"),
            F.count_if(c.isNull()).cast("bigint").alias("null_count"),
            (F.avg(c) if num else F.lit(None).cast("double")).cast("double").alias("mean"),
            (F.stddev_samp(c) if num else F.lit(None).cast("double")).cast("double").alias("std"),
            _text_of(F.min(c), f.dataType).alias("min"),
            _text_of(F.max(c), f.dataType).alias("max"),
        ]
        if approx_accuracy is not None and num:
            qs = F.percentile_approx(c.cast("double"), list(QUARTILES), approx_accuracy)
            stats += [qs[0].alias("q25"), qs[1].alias("median"), qs[2].alias("q75")]
        else:
            stats += [F.lit(None).cast("double").alias(n) for n in ("q25", "median", "q75")]
        aggs.append(F.struct(*stats))
    summary = df.agg(F.array(*aggs).alias("_cols")).select(F.inline("_cols"))
    return summary.withColumn("dataset", F.lit(dataset))


DESCRIBE_COLUMNS = (
    "dataset", "column_name", "count", "null_count", "mean", "std",
    "min", "q25", "median", "q75", "max",
)


def describe_tables(
    tables: dict[str, DataFrame], exact: bool = True, accuracy: int = 10000
) -> DataFrame:
    """Summary statistics for every column of every table: count, nulls,
    mean, sample standard deviation, quartiles (numeric columns only), and
    min and max as text.

    ``exact=False`` uses ``percentile_approx`` with ``accuracy`` (relative
    rank error ``1/accuracy``), which needs bounded memory per task and no
    sort; the other statistics stay exact.
    """
    summaries = None
    for dataset, df in tables.items():
        part = _column_summaries(df, dataset, None if exact else accuracy)
        summaries = part if summaries is None else summaries.unionByName(part)
    if exact and (quartiles := exact_quartiles(tables)) is not None:
        summaries = summaries.drop("q25", "median", "q75").join(
            quartiles, ["dataset", "column_name"], "left"
        )
    return summaries.select(*DESCRIBE_COLUMNS)


def describe_columns(
    df: DataFrame, dataset: str, exact: bool = True, accuracy: int = 10000
) -> DataFrame:
    """:func:`describe_tables` for a single table."""
    return describe_tables({dataset: df}, exact, accuracy)

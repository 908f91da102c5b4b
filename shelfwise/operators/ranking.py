"""Rankings: top and bottom k, and a dense position over a whole table.

No function here sends all rows to one task.  Top-k uses Spark's
take-ordered plan (each task keeps its own k best rows; the final merge sees
at most k rows per task).  :func:`with_row_index` numbers a sorted table of
any size: the sort is range partitioned, each task counts its rows, and the
per-task counts, one row per partition, become offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_RECORD_BITS = 33
_RECORD_MASK = (1 << _RECORD_BITS) - 1


def with_row_index(
    df: DataFrame, order: Sequence[Column], name: str = "row_index", start: int = 0
) -> DataFrame:
    """Add ``name``: the row's position in ``order``, counting from ``start``.

    ``order`` should be a total order (end it with a unique key) so the
    numbering is repeatable; rows that are fully identical may trade places,
    which does not change the result.
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.select(
        "*",
        F.shiftrightunsigned("_mid", _RECORD_BITS).alias("_part"),
        (F.col("_mid").bitwiseAND(F.lit(_RECORD_MASK))).alias("_rec"),
    ).drop("_mid")
    # The counts and the numbered rows must come from one execution of the
    # sort; storing it once also spares sorting twice.
    tagged = materialize(tagged)
    # One row per partition of the sort: bounded by the partition count.
    offsets = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = offsets.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_rec") + F.lit(start))
        .drop("_part", "_rec", "_offset")
    )


def with_stored_position(
    df: DataFrame,
    file_col: str,
    block_col: str,
    row_col: str,
    name: str = "position",
    start: int = 0,
) -> DataFrame:
    """Add ``name``: the row's position in the order the source stores rows,
    given each row's file, split start within the file, and record number.

    Rows of one split carry consecutive record numbers, so a position is
    the split's offset (rows in all earlier splits) plus the record's
    distance from the split's first record.  Only one row per split is
    aggregated and broadcast; the table itself is never sorted.
    """
    splits = df.groupBy(file_col, block_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min(row_col).alias("_base")
    )
    # One row per input split: bounded by the number of files and splits.
    earlier = Window.orderBy(file_col, block_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        file_col, block_col, "_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        df.join(F.broadcast(offsets), [file_col, block_col])
        .withColumn(name, F.col("_offset") + (F.col(row_col) - F.col("_base")) + F.lit(start))
        .drop("_base", "_offset")
    )


def dense_rank_by(
    df: DataFrame, order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Rank every row 1..n in ``order`` without gaps (ties broken by ``order``)."""
    return with_row_index(df, order, name, start=1).withColumn(
        name, F.col(name).cast("int")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in column ``rank``."""
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_and_bottom(
    df: DataFrame, metric: str, key: str, k: int, drop_null: bool = True
) -> DataFrame:
    """``k`` rows with side ``top`` (highest ``metric`` first) and ``k`` rows
    with side ``bottom`` (lowest first); ties go to the lower ``key``.

    Rows with a null metric are not ranked.  The sides overlap when there
    are fewer than ``2k`` rows.
    """
    if drop_null:
        df = df.where(F.col(metric).isNotNull())
    top = top_k(df, [F.desc(metric), F.asc(key)], k).withColumn("side", F.lit("top"))
    bottom = top_k(df, [F.asc(metric), F.asc(key)], k).withColumn(
        "side", F.lit("bottom")
    )
    return top.unionByName(bottom)

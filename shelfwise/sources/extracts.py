"""Reading the five extracts with their declared schemas.

An extract is found under a source folder as ``<name>.parquet`` (a file or a
folder of part files), ``<name>.csv`` or ``<name>/`` (Parquet part files).
Its columns are checked against the declared schema before anything reads
the rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfwise.operators.cleaning import ORDER_COLUMNS
from shelfwise.schemas import source_schema
from shelfwise.sources import fs

_RECORD_MASK = (1 << 33) - 1


class SchemaMismatchError(ValueError):
    """An extract's columns differ from its declared schema."""


@dataclass(frozen=True)
class ColumnCheck:
    column_name: str
    position: int | None
    expected_type: str | None
    found_type: str | None
    status: str


def compare_schema(found: StructType, declared: StructType) -> list[ColumnCheck]:
    """One check per declared column (``ok``, ``missing``, ``wrong_type`` or
    ``wrong_position``) and one ``extra`` per undeclared column.  Names
    compare exactly, case included."""
    found_pos = {f.name: i for i, f in enumerate(found.fields, start=1)}
    found_type = {f.name: f.dataType.simpleString() for f in found.fields}
    checks = []
    for pos, field in enumerate(declared.fields, start=1):
        expected = field.dataType.simpleString()
        got = found_type.get(field.name)
        if got is None:
            status = "missing"
        elif got != expected:
            status = "wrong_type"
        elif found_pos[field.name] != pos:
            status = "wrong_position"
        else:
            status = "ok"
        checks.append(ColumnCheck(field.name, pos, expected, got, status))
    declared_names = {f.name for f in declared.fields}
    for field in found.fields:
        if field.name not in declared_names:
            checks.append(
                ColumnCheck(field.name, None, None, field.dataType.simpleString(), "extra")
            )
    return checks


def check_schema(found: StructType, declared: StructType, dataset: str) -> None:
    bad = [c for c in compare_schema(found, declared) if c.status != "ok"]
    if bad:
        detail = ", ".join(f"{c.column_name}: {c.status}" for c in bad)
        raise SchemaMismatchError(f"{dataset} does not match its declared schema: {detail}")


def found_schema(spark: SparkSession, path: str, fmt: str, dataset: str) -> StructType:
    """Columns of an extract as stored.  A CSV file names its columns but not
    their types, so a declared column counts as being of its declared type;
    values that do not fit fail the read itself."""
    if fmt == "parquet":
        return spark.read.parquet(path).schema
    declared = {f.name: f.dataType for f in source_schema(dataset)}
    header = spark.read.option("header", True).option("escape", '"').csv(path).schema
    return StructType([StructField(f.name, declared.get(f.name, f.dataType)) for f in header])


def locate_extract(spark: SparkSession, source_dir: str, dataset: str) -> tuple[str, str]:
    """Path and format (``parquet`` or ``csv``) of an extract."""
    base = source_dir.rstrip("/")
    for path, fmt in (
        (f"{base}/{dataset}.parquet", "parquet"),
        (f"{base}/{dataset}.csv", "csv"),
        (f"{base}/{dataset}", "parquet"),
    ):
        if fs.exists(spark, path):
            return path, fmt
    raise FileNotFoundError(f"no extract named {dataset} under {source_dir}")


def read_extract(
    spark: SparkSession,
    source_dir: str,
    dataset: str,
    keep_order: bool = False,
    check: bool = True,
) -> DataFrame:
    """Read one extract with its declared column names, order and types.

    With ``keep_order`` the frame also carries the row's stored position in
    hidden columns (file, block, row within block), taken from the scan
    itself before any shuffle; cleaning turns them into ``seq``.
    """
    declared = source_schema(dataset)
    path, fmt = locate_extract(spark, source_dir, dataset)
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            # Text is kept exactly as stored, spaces included.
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            # Only the events' free text may hold line breaks; reading them
            # keeps a file in one task, which this small calendar allows.
            .option("multiLine", dataset == "holiday_events")
            .schema(declared)
            .csv(path)
        )
        order_cols = [
            F.col("_metadata.file_path"),
            F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id().bitwiseAND(F.lit(_RECORD_MASK)),
        ]
    else:
        return read_parquet_extract(spark, path, dataset, keep_order, check)
    if keep_order:
        df = df.select(
            "*", *[c.alias(name) for c, name in zip(order_cols, ORDER_COLUMNS)]
        )
    return df


def read_parquet_extract(
    spark: SparkSession, path: str, dataset: str, keep_order: bool = False, check: bool = True
) -> DataFrame:
    """Read a Parquet extract (or a landed raw table) at ``path``.

    The stored order is (file path, row within file); part files that
    Spark writes are numbered in partition order, so a table landed with
    its order kept reads back in the same order.
    """
    df = spark.read.parquet(path)
    if check:
        check_schema(df.schema, source_schema(dataset), dataset)
    if keep_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(ORDER_COLUMNS[0]),
            F.lit(0).cast("bigint").alias(ORDER_COLUMNS[1]),
            F.col("_metadata.row_index").alias(ORDER_COLUMNS[2]),
        )
    return df


def read_extracts(
    spark: SparkSession, source_dir: str, datasets, keep_order_for=()
) -> dict[str, DataFrame]:
    """Several extracts at once; their footer reads run side by side."""
    datasets = list(datasets)
    with ThreadPoolExecutor(max_workers=max(1, len(datasets))) as pool:
        built = pool.map(
            lambda d: read_extract(spark, source_dir, d, keep_order=d in keep_order_for), datasets
        )
        return dict(zip(datasets, built))

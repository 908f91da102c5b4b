"""Stage tables that are replaced whole.

A table lives in a folder; each write adds a numbered version folder
(``version-000001``, ...) and Spark's job commit marks it complete with
``_SUCCESS``.  Readers take the highest complete version.  A write that is
stopped half way therefore leaves the previous version in force, and a rerun
simply writes the next number: no reader ever sees a partial table, and no
write ever appends to an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import fs

_PREFIX = "version-"


def _versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, path):
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def _version_path(path: str, n: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{n:06d}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version, or None."""
    for n in reversed(_versions(spark, path)):
        candidate = _version_path(path, n)
        if fs.exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return None


def table_exists(spark: SparkSession, path: str) -> bool:
    return latest_version(spark, path) is not None


def next_version(spark: SparkSession, path: str) -> str:
    """Folder for the next version of the table at ``path``."""
    existing = _versions(spark, path)
    return _version_path(path, existing[-1] + 1 if existing else 1)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``path``."""
    target = next_version(df.sparkSession, path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_table(spark: SparkSession, path: str) -> DataFrame:
    latest = latest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no complete version of the table at {path}")
    return spark.read.parquet(latest)

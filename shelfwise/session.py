"""Session settings and the shared working folder.

Jobs that write stage tables, profiles, reports or stream checkpoints put
them under the folder the cluster names in ``spark.checkpoint.dir``: it is
shared by every executor, so a lost executor's work can be redone and a
rerun finds the stage outputs of the last run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings for the analytical jobs.  AQE re-plans joins and partition
#: counts from real shuffle sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app_name: str = "shelfwise", conf: dict | None = None
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a machine-local folder would not survive the
    loss of the machine and is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    return path.rstrip("/")


def materialize(df):
    """Write ``df`` as a Parquet table in a fresh folder under the shared
    folder and read it back, cutting its lineage: later references reuse
    the stored rows instead of recomputing the plan, and a lost executor's
    share is read back rather than rebuilt from the extracts."""
    spark = df.sparkSession
    path = new_run_dir(spark, "kept")
    df.write.parquet(path)
    return spark.read.parquet(path)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/shelfwise/{label}-{uuid.uuid4().hex[:12]}"

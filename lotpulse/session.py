"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "lotpulse",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    On a local session without the setting, a fresh folder under the system temp
    directory is made and registered, so tests and laptops work. On a cluster the
    setting is required, because executors must all see the folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="lotpulse-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job under the shared folder."""
    base = shared_dir(spark)
    return f"{base}/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder, and read back.

    Several uses of the result then run its plan once. Unlike a cached frame it holds no
    executor memory after its last use, and losing an executor loses nothing.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

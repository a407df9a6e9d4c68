"""Session construction and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "budgetlens", **conf: str) -> SparkSession:
    """Create (or get) a session configured the way the reports expect.

    Timestamps are interpreted in UTC (hour-of-day reports and the monthly
    table partitions depend on it), adaptive execution is on so that join
    strategies, partition counts and skewed partitions are decided from
    runtime statistics, and the web UI is off.  ``conf`` entries override
    the defaults, e.g. ``spark.sql.shuffle.partitions``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", defaults["spark.sql.session.timeZone"])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables and checkpoints.

    Read from ``spark.checkpoint.dir``; every executor and the driver must be
    able to reach it, so a machine-local folder is never substituted here.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def fresh_subdir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"

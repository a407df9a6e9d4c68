"""Bring the fact table up to date from a topic dump without loading everything again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.columns import SERVICE, TS
from budgetlens.schema import metrics_columns
from budgetlens.session import fresh_subdir
from budgetlens.sources.messages import checked_rows
from budgetlens.sources.store import read_replaceable_months, replace_months
from budgetlens.sources.tables import MONTH, month_of

#: What makes two series points the same service hour (the application is sometimes not sent).
HOUR_KEY = [SERVICE, "transaction_id", TS]

#: Of several points of one hour, the greatest in these columns is the newest.
_AGE = ["published_at", "topic", "kafka_partition", "kafka_offset", "point_index"]


def _months(rows: DataFrame) -> list[int]:
    """The months of some rows, of which there are few."""
    return [r[0] for r in rows.select(month_of(F.col(TS))).distinct().collect()]


def hour_changes(messages: DataFrame, metrics: DataFrame) -> DataFrame:
    """The service hours of a topic dump that the table lacks or holds in an older state.

    One fact row per hour, with ``action`` ('insert' or 'update'),
    ``rows_replaced`` (the table's rows of that hour) and ``published_at``.
    An hour is outdated if all its rows were loaded before its newest point
    was published.  Points that the strict load rejects are left out.

    The points are decoded once, into the shared folder.  Only their keys and
    ages are compared with the table; the other columns are fetched for the
    hours that change.
    """
    loaded = F.greatest(F.date_trunc("second", F.current_timestamp()), F.col("published_at"))
    staged = fresh_subdir(messages.sparkSession, "newest-points")
    rows = checked_rows(messages, keep=_AGE[:-1], ingestion_time=loaded).where("reject_reason is null")
    rows.drop("reject_reason", "value").withColumn("_row", F.monotonically_increasing_id()).write.parquet(staged)
    points = messages.sparkSession.read.parquet(staged)

    newest = points.groupBy(*HOUR_KEY).agg(F.max(F.struct(*_AGE, "_row")).alias("_new"))
    if MONTH in metrics.columns:
        metrics = metrics.where(F.col(MONTH).isin(_months(points)))
    held = metrics.groupBy(*HOUR_KEY).agg(F.count(F.lit(1)).alias("rows_replaced"), F.max("ingestion_time").alias("_loaded"))
    changed = newest.join(held, HOUR_KEY, "left").where("rows_replaced is null or _loaded < _new.published_at").select(
        F.col("_new._row").alias("_row"), F.when(F.col("rows_replaced").isNull(), "insert").otherwise("update").alias("action"),
        F.coalesce("rows_replaced", F.lit(0)).cast("long").alias("rows_replaced"))
    return points.join(changed, "_row").select(*metrics_columns(), "action", "rows_replaced", "published_at")


def with_changes(metrics: DataFrame, changes: DataFrame) -> DataFrame:
    """The fact table with exactly one row for each changed hour, and all rows of the others."""
    columns = metrics_columns()
    return metrics.select(*columns).join(changes.select(*HOUR_KEY), HOUR_KEY, "left_anti").select(*columns).unionByName(changes.select(*columns))


def merge_messages(messages: DataFrame, table_dir: str) -> DataFrame:
    """Update a table of replaceable months from a topic dump; returns the changed hours.

    Only months with changed hours are read whole and written anew.
    """
    spark, changes_dir = messages.sparkSession, fresh_subdir(messages.sparkSession, "changed-hours")
    metrics = read_replaceable_months(spark, table_dir)
    hour_changes(messages, metrics).write.parquet(changes_dir)
    changes = spark.read.parquet(changes_dir)
    months = _months(changes)
    if months:
        replace_months(with_changes(metrics.where(F.col(MONTH).isin(months)), changes), table_dir)
    return changes

"""Readers for the service-reliability tables and the time-window helpers.

Every reader takes a path.  A folder written by ``sources.store.write_metrics``
is partitioned by ``yyyymm``; when that column is present, time filters also
constrain it, so a trailing-window report reads only the months it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.functions.columns import TS

MONTH = "yyyymm"

TABLES = (
    "transaction_metrics",
    "metric_messages",
    "api_responses",
    "error_logs",
    "service_watchlists",
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly fact table, one row per service and hour."""
    return read_table(spark, base_dir, "transaction_metrics")


def _newest_rows(df: DataFrame) -> DataFrame:
    """The rows that can hold the latest timestamp: on a month-partitioned table,
    only the newest month (the writer partitions by the month of the timestamp).

    The newest month is a scalar subquery over the partition column alone.
    """
    return df.where(F.col(MONTH) == df.select(F.max(MONTH)).scalar()) if MONTH in df.columns else df


def latest_time(df: DataFrame, ts: str = TS) -> Column:
    """The table-wide latest timestamp as a scalar subquery.

    This is the default anchor of the trailing-window reports.  It is taken
    over the whole input, before any service filter; on a month-partitioned
    table only the newest month is read.
    """
    source = _newest_rows(df) if ts == TS else df
    return source.select(F.max(ts)).scalar()


def window_start(df: DataFrame, span: Column, as_of=None, ts: str = TS) -> Column:
    """Start of the trailing window ``[anchor - span, anchor]``.

    With the default anchor this is one scalar subquery, ``max(ts) - span``,
    so the comparison against it is pushed into the Parquet scan as is.
    """
    if as_of is None:
        source = _newest_rows(df) if ts == TS else df
        return source.select(F.max(ts) - span).scalar()
    return resolve_as_of(df, as_of) - span


def trailing(df: DataFrame, span: Column, as_of=None, ts: str = TS) -> Column:
    """Row predicate for the trailing window that ends at ``as_of``.

    With the default anchor (the table's latest time) every row is at or
    before the anchor, so only the start bound is applied.
    """
    start = window_start(df, span, as_of, ts)
    end = None if as_of is None else resolve_as_of(df, as_of)
    return in_window(df, start, end, ts)


def in_utc(ts: Column) -> Column:
    """A timestamp whose fields, read in the session's zone, are those of UTC."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def month_of(ts: Column) -> Column:
    """Year and month in UTC as a number, whatever the session's zone."""
    return F.date_format(in_utc(ts), "yyyyMM").cast("int")


def in_window(df: DataFrame, start: Column | None, end: Column | None, ts: str = TS,
              end_inclusive: bool = True) -> Column:
    """Row predicate ``start <= ts <= end`` (or ``< end``), plus month pruning.

    Either bound may be None.  On a month-partitioned table the same bounds
    are applied to the partition column so whole months are skipped.
    """
    t = F.col(ts)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (t >= start)
    if end is not None:
        cond = cond & ((t <= end) if end_inclusive else (t < end))
    if MONTH in df.columns and ts == TS:
        if start is not None:
            cond = cond & (F.col(MONTH) >= month_of(start))
        if end is not None:
            cond = cond & (F.col(MONTH) <= month_of(end))
    return cond


def minutes(n: int | float) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(n) * 60.0))


def hours(n: int | float) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(n) * 3600.0))


def days(n: int | float) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(n) * 86400.0))


def resolve_as_of(df: DataFrame, as_of) -> Column:
    """A user-supplied anchor (datetime, string or Column), or the table's latest time."""
    if as_of is None:
        return latest_time(df)
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")

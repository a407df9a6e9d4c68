"""Reports over error log lines (service, time, code, count, message text)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.sources.tables import minutes, trailing


def top_errors(error_logs: DataFrame, limit: int = 10) -> DataFrame:
    """Most frequent error codes across all services by summed error count.

    Codes compare exactly as stored; lines without a code are left out.
    """
    return (
        error_logs.where(F.col("error_codes").isNotNull())
        .groupBy(F.col("error_codes").alias("error_code"))
        .agg(
            F.sum("error_count").cast("long").alias("total_errors"),
            F.count_distinct("service_name").alias("services"),
            F.count(F.lit(1)).alias("log_lines"),
        )
        .orderBy(F.desc("total_errors"), F.asc("error_code"))
        .limit(limit)
    )


def error_code_distribution(error_logs: DataFrame, window_minutes: int = 30,
                            service: str | None = None, as_of=None) -> DataFrame:
    """Count and share of each error code in a trailing window.

    The anchor defaults to the latest log time of the whole table, taken
    before the service filter.  Lines without a code form one group.  The
    window total is a one-row aggregate cross-joined to the per-code rows.
    """
    window = trailing(error_logs, minutes(window_minutes), as_of, ts="record_time")
    df = error_logs.where(window)
    if service is not None:
        df = df.where(F.col("service_name") == F.lit(service))
    per_code = df.groupBy(F.col("error_codes").alias("error_code")).agg(
        F.sum("error_count").cast("long").alias("error_count")
    )
    window_total = per_code.agg(F.sum("error_count").alias("_total"))
    return per_code.crossJoin(window_total).select(
        "error_code",
        "error_count",
        F.when(F.col("_total") > 0, F.col("error_count") / F.col("_total") * F.lit(100.0))
        .otherwise(F.lit(0.0)).alias("share_percent"),
    )


def error_details(error_logs: DataFrame, error_code: str = "500", limit: int = 5) -> DataFrame:
    """The newest log lines for one error code (ties by service, then message)."""
    return (
        error_logs.where(F.col("error_codes") == F.lit(error_code))
        .select("service_name", "record_time", "error_codes", "error_count", "error_details")
        .orderBy(F.desc("record_time"), F.asc("service_name"), F.asc_nulls_last("error_details"))
        .limit(limit)
    )


def signature(details: Column) -> Column:
    """The first line of a message with every word that holds a digit replaced by ``#``."""
    first_line = F.substring_index(details, "\n", 1)
    return F.regexp_replace(first_line, "(?<![A-Za-z0-9])[A-Za-z]*[0-9][A-Za-z0-9]*", "#")


def error_signatures(logs: DataFrame) -> DataFrame:
    """Log lines grouped by message signature, most errors first.

    Messages that differ only in numbers and ids recur for the same reason.
    Lines without details form one group with a null signature.  Lines are
    summed by signature, service and code first, so that a frequent message
    reaches later steps as a few rows.
    """
    sums = logs.groupBy(signature(F.col("error_details")).alias("signature"), "service_name", "error_codes").agg(
        F.sum("error_count").alias("errors"),
        F.count(F.lit(1)).alias("lines"),
        F.min("record_time").alias("first_seen"),
        F.max("record_time").alias("last_seen"),
    )
    codes = sums.where("error_codes is not null").groupBy("signature", "error_codes").agg(F.sum("errors").alias("errors"))
    top = codes.groupBy(F.col("signature").alias("_signature")).agg(
        F.min(F.struct(-F.col("errors"), "error_codes")).alias("_top")
    )
    groups = sums.groupBy("signature").agg(
        F.sum("errors").alias("errors"),
        F.sum("lines").alias("lines"),
        F.count_distinct("service_name").alias("services"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return (
        groups.join(top, F.col("signature").eqNullSafe(F.col("_signature")), "left")
        .select("signature", "errors", "lines", "services", F.col("_top.error_codes").alias("top_error_code"),
                "first_seen", "last_seen")
        .orderBy(F.desc("errors"), "signature")
    )

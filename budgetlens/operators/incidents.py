"""Breached hours joined into incidents, with the errors logged meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.functions.columns import SERVICE, TS, num, to_long, total, zero_if_null
from budgetlens.sources.tables import hours as hours_long


def incidents(metrics: DataFrame) -> DataFrame:
    """Each service's longest runs of breached hours without an unbreached hour between them.

    Hours without traffic and rows without a usable time do not count.  Rows
    are first reduced to one per service and hour, so the window over a
    service holds no more rows than its history has hours, however often
    they were loaded.
    """
    used = metrics.where((num("total_count") > 0) & (F.unix_micros(TS) != 0))
    flag = lambda c: F.coalesce(F.bool_or(c), F.lit(False))
    hourly = used.groupBy(F.col(SERVICE).alias("service_name"), TS).agg(
        flag("eb_or_response_breached").alias("breached"), flag("eb_breached").alias("error"),
        flag("response_breached").alias("latency"),
        total("total_count").alias("requests"), total("error_count").alias("errors"),
    )
    service = Window.partitionBy("service_name")
    runs = hourly.select(
        "*", F.count_if(~F.col("breached")).over(service.orderBy(TS)).alias("run"), F.max(TS).over(service).alias("newest"))
    return runs.where("breached").groupBy("service_name", "run").agg(
        F.min(TS).alias("started"),
        (F.max(TS) + hours_long(1)).alias("ended"),
        (F.max(TS) == F.max("newest")).alias("ongoing"),
        F.count(F.lit(1)).alias("breached_hours"),
        F.count_if("error").alias("error_hours"),
        F.count_if("latency").alias("latency_hours"),
        to_long(F.sum("requests")).alias("total_requests"),
        to_long(zero_if_null(F.sum("errors"))).alias("total_errors"),
    ).drop("run")


def incident_report(metrics: DataFrame, error_logs: DataFrame) -> DataFrame:
    """Incidents with the number of errors logged while they lasted and the most frequent error code.

    Incidents meet log lines by service and day, so that no line is compared
    with incidents of other days.
    """
    found = incidents(metrics)
    day = lambda c: F.expr(f"unix_seconds({c}) div 86400")
    spans = found.select("service_name", "started", "ended", F.explode(F.sequence(day("started"), day("ended"))).alias("_day"))
    lines = error_logs.select("service_name", "record_time", F.col("error_codes").alias("code"), "error_count", day("record_time").alias("_day"))
    codes = (
        spans.join(lines, ["service_name", "_day"]).where("started <= record_time and record_time < ended")
        .groupBy("service_name", "started", "code").agg(F.sum("error_count").alias("errors"))
    )
    logged = codes.groupBy("service_name", "started").agg(
        F.sum("errors").alias("logged_errors"),
        F.min(F.when(F.col("code").isNotNull(), F.struct(-F.col("errors"), "code"))).getField("code").alias("top_error_code"),
    )
    return found.join(logged, ["service_name", "started"], "left").select(
        *found.columns, F.coalesce("logged_errors", F.lit(0).cast("long")).alias("logged_errors"), "top_error_code")

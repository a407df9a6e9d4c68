"""Forecasts of error budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.columns import SERVICE, TS
from budgetlens.sources.tables import days, hours, in_utc, in_window, latest_time


def budget_forecast(metrics: DataFrame, pace_days: int = 7) -> DataFrame:
    """When each service will have used up this month's error budget at its current pace.

    The month is that of the table's latest hour, in UTC.  The budget allowed
    so far is carried on over the whole month; the pace is that of the last
    ``pace_days`` days, which may reach into the month before.  Services
    without a budget or without rows this month are absent.  NaN counts as 0.
    All sums come from one aggregate over the rows since the earlier start.
    """
    as_of = latest_time(metrics)
    zone = F.current_timezone()
    month = F.date_trunc("month", in_utc(as_of))
    start = F.from_utc_timestamp(month, zone)
    end = F.from_utc_timestamp(F.add_months(month, 1).cast("timestamp"), zone)
    now = as_of + hours(1)
    number = lambda c: F.nanvl(F.col(c), F.lit(0.0))
    this_month, recent = F.col(TS) >= start, F.col(TS) > as_of - days(pace_days)
    seconds = lambda a, b: (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1e6)

    rows = metrics.where(in_window(metrics, F.least(start, as_of - days(pace_days)), None))
    sums = rows.groupBy(F.col(SERVICE).alias("service_name")).agg(
        F.sum(F.when(this_month, number("error_count"))).alias("errors_so_far"),
        F.sum(F.when(this_month, number("total_count") * number("eb_allocated_percent") / 100)).alias("_allowed"),
        (F.sum(F.when(recent, number("error_count")).otherwise(0.0)) / F.lit(float(pace_days))).alias("errors_per_day"),
    )
    budget = sums.withColumn("month_budget", F.col("_allowed") * seconds(start, end) / seconds(start, now)).where("month_budget != 0")
    left = F.col("month_budget") - F.col("errors_so_far")
    days_left = F.when(left <= 0, F.lit(0.0)).when(F.col("errors_per_day") != 0, left / F.col("errors_per_day"))
    status = (
        F.when(left <= 0, F.lit("exhausted"))
        .when(days_left < seconds(now, end) / 86400, F.lit("runs_out"))
        .otherwise(F.lit("lasts"))
    )
    return budget.select(
        "service_name", "errors_so_far", "month_budget",
        (F.col("errors_so_far") / F.col("month_budget") * 100).alias("budget_used_percent"),
        "errors_per_day", days_left.alias("days_left"), status.alias("status"),
    )

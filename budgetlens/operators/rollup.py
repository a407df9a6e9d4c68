"""The daily table per service, from which frequent reports answer without reading every hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.columns import SERVICE, TS, num, total, zero_if_null
from budgetlens.sources.tables import MONTH, in_utc


def utc_day() -> Column:
    return F.to_date(in_utc(F.col(TS)))


def daily_rollup(metrics: DataFrame) -> DataFrame:
    """One row per service and UTC day with sums, value counts, targets and the burn rate.

    Means are kept as a sum and the number of values in it, so that any set of
    days adds up to the mean over all their hours.  NaN counts as missing.
    """
    days = metrics.groupBy(F.col(SERVICE).alias("service_name"), utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        total("total_count").alias("total_count"),
        total("error_count").alias("error_count"),
        zero_if_null(total("error_rate")).alias("error_rate_sum"),
        F.count(num("error_rate")).alias("error_rate_rows"),
        zero_if_null(total("avg_response_time")).alias("response_time_sum"),
        F.count(num("avg_response_time")).alias("response_time_rows"),
        F.max(num("short_target_slo")).alias("error_target"),
        F.max(num("response_slo")).alias("response_target"),
    )
    mean_rate = F.try_divide(F.col("error_rate_sum"), F.col("error_rate_rows"))
    return days.withColumn("burn_rate", zero_if_null(F.try_divide(mean_rate, F.col("error_target")) * 100))


def refreshed_rollup(daily: DataFrame, metrics: DataFrame, loaded_after) -> DataFrame:
    """The daily table after further loads: equal to a new one over all of ``metrics``.

    Only days with a row loaded after ``loaded_after`` (by ``ingestion_time``)
    are computed again, however old they are.  On a month-partitioned table
    only their months are read.
    """
    keys = ["_day", *([MONTH] if MONTH in metrics.columns else [])]
    hours = metrics.withColumn("_day", utc_day())
    touched = hours.where(F.col("ingestion_time") > F.lit(loaded_after).cast("timestamp")).select(*keys).distinct()
    again = daily_rollup(hours.join(touched, keys, "left_semi"))
    kept = daily.join(touched.select(F.col("_day").alias("day")), "day", "left_anti")
    return kept.select(*again.columns).unionByName(again)

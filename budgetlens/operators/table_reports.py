"""Scans, projections and whole-table profiles of the hourly fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.columns import SERVICE, TS, mean, num
from budgetlens.operators.labelled import with_labels
from budgetlens.sources.tables import in_utc, in_window

# Older report names of the fact columns, as (new column, old name).
LEGACY_NAMES = [
    (SERVICE, "service_name"),
    (TS, "record_time"),
    ("total_count", "total_count"),
    ("error_count", "error_count"),
    ("error_rate", "error_rate"),
    ("avg_response_time", "response_time_avg"),
    ("percentile_50", "response_time_p50"),
    ("percentile_95", "response_time_p95"),
    ("percentile_99", "response_time_p99"),
    ("short_target_slo", "target_error_slo_perc"),
    ("response_slo", "target_response_slo_sec"),
]

#: Numbers of 64 bits that mark repeated keys in ``latest_points``; a power of two.
_KEY_WORDS = 1 << 19


def service_logs(metrics: DataFrame, service: str | None = None, start=None, end=None) -> DataFrame:
    """Fact rows under the older report column names.

    Optional exact service filter and inclusive ``start``/``end`` bounds.
    Values pass through unchanged (NaN stays NaN); duplicates are kept.
    """
    df = metrics
    if service is not None:
        df = df.where(F.col(SERVICE) == F.lit(service))
    lo = None if start is None else F.lit(start).cast("timestamp")
    hi = None if end is None else F.lit(end).cast("timestamp")
    if lo is not None or hi is not None:
        df = df.where(in_window(df, lo, hi))
    return df.select(*[F.col(new).alias(old) for new, old in LEGACY_NAMES])


def list_services(metrics: DataFrame) -> DataFrame:
    """Distinct service names exactly as stored ('' and case variants are distinct)."""
    return metrics.select(F.col(SERVICE).alias("service_name")).distinct()


def time_range(metrics: DataFrame) -> DataFrame:
    """Earliest and latest event time over every row, 1970 parse failures included."""
    return metrics.agg(F.min(TS).alias("min_time"), F.max(TS).alias("max_time"))


def quality_profile(metrics: DataFrame) -> DataFrame:
    """One-row data-quality profile.

    Distinct days and services are counted over a per-(service, day)
    pre-aggregate, so the exact distinct counts never expand the full table.
    """
    def missing(c: str):
        return F.col(c).isNull() | F.isnan(F.col(c))

    per_day = metrics.groupBy(
        F.col(SERVICE).alias("svc"), F.to_date(in_utc(F.col(TS))).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(missing("error_rate")).alias("null_error_rate"),
        F.count_if(missing("avg_response_time")).alias("null_response_time"),
        F.count_if(missing("short_target_slo")).alias("null_slo_target"),
        F.count_if(F.col("total_count") == 0).alias("zero_request_rows"),
        F.count_if(F.col(SERVICE).isNull() | (F.col(SERVICE) == "")).alias("empty_service_rows"),
        F.min(TS).alias("min_time"),
        F.max(TS).alias("max_time"),
    )
    return per_day.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("null_error_rate"), F.lit(0)).cast("long").alias("null_error_rate"),
        F.coalesce(F.sum("null_response_time"), F.lit(0)).cast("long").alias("null_response_time"),
        F.coalesce(F.sum("null_slo_target"), F.lit(0)).cast("long").alias("null_slo_target"),
        F.coalesce(F.sum("zero_request_rows"), F.lit(0)).cast("long").alias("zero_request_rows"),
        F.coalesce(F.sum("empty_service_rows"), F.lit(0)).cast("long").alias("empty_service_rows"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
        F.count_distinct("day").alias("distinct_days"),
        F.count_distinct("svc").alias("distinct_services"),
    )


def records_per_service(metrics: DataFrame, limit: int = 20) -> DataFrame:
    """The services with the most rows, ties by name."""
    return (
        metrics.groupBy(F.col(SERVICE).alias("service_name"))
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), F.asc("service_name"))
        .limit(limit)
    )


def duplicate_points(metrics: DataFrame) -> DataFrame:
    """Service hours held by more than one row, to size replay damage.

    The point key is (transaction_name, application_id, transaction_id,
    timestamp).  ``identical`` says whether all copies agree in every column
    but ``ingestion_time``.  Rows are compared through two independent 64-
    and 32-bit hashes of those columns, so only the narrow key, the hashes
    and the load time are shuffled, not the 81-column rows.  NaN hashes
    equal to NaN and -0.0 is folded into 0.0 first, matching value equality.
    """
    key = [SERVICE, "application_id", "transaction_id", TS]
    doubles = {f.name for f in metrics.schema.fields if f.dataType.typeName() in ("double", "float")}
    payload = []
    for c in metrics.columns:
        if c in key or c == "ingestion_time":
            continue
        x = F.col(c)
        payload.append(F.when(x == 0, F.lit(0.0)).otherwise(x) if c in doubles else x)
    h1 = F.xxhash64(*payload)
    h2 = F.hash(*payload)
    return (
        metrics.select(*key, "ingestion_time", h1.alias("h1"), h2.alias("h2"))
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("ingestion_time").alias("load_times"),
            F.min("ingestion_time").alias("first_loaded"),
            F.max("ingestion_time").alias("last_loaded"),
            ((F.min("h1") == F.max("h1")) & (F.min("h2") == F.max("h2"))).alias("identical"),
        )
        .where(F.col("copies") >= 2)
    )


def with_service_name(metrics: DataFrame) -> DataFrame:
    """The fact table with ``service_name`` as a copy of ``transaction_name``."""
    return metrics.withColumn("service_name", F.col(SERVICE))


def adhoc_sql(metrics: DataFrame, sql: str, view: str = "transaction_metrics", args=None) -> DataFrame:
    """Run caller-written Spark SQL over the fact table.

    The table is visible under ``view`` with an extra ``service_name``
    column.  Use named parameters (``:name`` with ``args``) for values
    instead of pasting them into the text.
    """
    with_service_name(metrics).createOrReplaceTempView(view)
    return metrics.sparkSession.sql(sql, args=args)


def top_error_to_target_ratio(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Services with the highest mean error rate over their largest target (no x 100)."""
    ratio = F.try_divide(mean("error_rate"), F.max(num("short_target_slo")))
    return (
        metrics.groupBy(F.col(SERVICE).alias("service_name"))
        .agg(ratio.alias("burn_rate"))
        .orderBy(F.desc_nulls_last("burn_rate"), F.asc("service_name"))
        .limit(limit)
    )


def high_budget_consumers(metrics: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Services whose mean consumed error-budget percentage exceeds ``threshold``."""
    consumed = with_labels(metrics, {"health_status": "eb_health"}, means={"avg_consumed": "eb_consumed_percent"})
    return consumed.where(F.col("avg_consumed") > F.lit(threshold)).select("service_name", "avg_consumed", "health_status")


def late_points(metrics: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per service, hours loaded long after their event time, to size late-arrival damage.

    The lag is ``ingestion_time - timestamp`` in hours.  Rows whose event
    time failed to parse (1970-01-01) have no meaningful lag and are left
    out.  A row is late when its lag exceeds ``late_hours``.  Columns:
    service_name, rows (rows with a valid time), late_rows, late_share_percent,
    max_lag_hours and mean_lag_hours (both over late rows; null without any).
    """
    valid = metrics.where(F.col(TS) > F.lit(0).cast("timestamp"))
    lag = (F.unix_micros("ingestion_time") - F.unix_micros(TS)) / F.lit(3_600_000_000.0)
    late = lag > F.lit(late_hours)
    agg = valid.groupBy(F.col(SERVICE).alias("service_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, lag)).alias("max_lag_hours"),
        F.avg(F.when(late, lag)).alias("mean_lag_hours"),
    )
    return agg.select(
        "service_name",
        "rows",
        "late_rows",
        (F.col("late_rows") / F.col("rows") * F.lit(100.0)).alias("late_share_percent"),
        "max_lag_hours",
        "mean_lag_hours",
    )


def latest_points(metrics: DataFrame) -> DataFrame:
    """The fact table keeping only the newest load of each service hour.

    The point key is (transaction_name, application_id, transaction_id,
    timestamp); of its copies the row with the latest ``ingestion_time``
    is kept, and among copies loaded at the same time the one that is
    greatest column by column.  Rows with a null in the key are all kept.

    Few hours have copies.  A table of bits, one for each of 2**25 hash values
    of the key at most, marks those that occur more than once.  It is small
    enough for every task whatever the size of the fact table, so only marked
    rows are shuffled and compared, by their true key.
    """
    key = [SERVICE, "application_id", "transaction_id", TS]
    repeated = metrics.groupBy(F.xxhash64(*key).alias("_hash")).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    word, bit = F.expr(f"shiftright(_hash, 6) & {_KEY_WORDS - 1}"), F.expr("int(_hash & 63)")
    marks = repeated.groupBy(word.alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, int(_hash & 63))")).alias("_bits"))
    marked = metrics.withColumn("_hash", F.xxhash64(*key)).withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    whole_key = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    copied = whole_key & (F.getbit(F.coalesce("_bits", F.lit(0).cast("long")), bit) == 1)
    rest = [c for c in metrics.columns if c not in key and c != "ingestion_time"]
    newest = F.max(F.struct(F.col("ingestion_time"), *[F.col(c) for c in rest])).alias("_row")
    kept = marked.where(copied).groupBy(*key).agg(newest)
    kept = kept.select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in metrics.columns])
    return marked.where(~copied).select(*metrics.columns).union(kept)

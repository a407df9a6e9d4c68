"""Health-label reports and service rankings.

Labels compare exactly and case-sensitively.  A representative label is the
service's value in its earliest row, taken in the same scan as the numbers
(``operators.labelled``); the ranking reports end in
``orderBy(...).limit(n)``, which Spark plans as a per-partition top-k
followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.columns import (
    DIMENSIONS,
    GREEN,
    HEALTHY,
    RED,
    SERVICE,
    UNHEALTHY,
    burn_rate,
    mean,
    num,
    to_long,
    total,
    zero_if_null,
)
from budgetlens.operators.labelled import with_labels


def _by_service(df: DataFrame, *aggs: Column) -> DataFrame:
    return df.groupBy(F.col(SERVICE).alias("service_name")).agg(*aggs)


def _is(dim_col: str, value: str) -> Column:
    """1 in rows with ``dim_col == value``, else 0; its maximum tells whether that ever was so."""
    return F.when(F.col(dim_col) == F.lit(value), 1).otherwise(0)


#: What the aggregate burn rate is made of, and the rate itself.
_BURN = {"means": {"_error_rate": "error_rate"}, "maxima": {"_target": "short_target_slo"}}


def _burn() -> Column:
    return F.try_divide(F.col("_error_rate"), F.col("_target")) * F.lit(100.0)


def _same(names: list[str]) -> dict[str, str]:
    return {name: name for name in names}


def aspirational_gap(metrics: DataFrame) -> DataFrame:
    """Services with hours healthy on the standard tier but unhealthy on the aspirational one.

    Only those hours are aggregated, so one such hour lists a service.
    """
    gap = ((F.col("eb_health") == HEALTHY) & (F.col("aspirational_eb_health") == UNHEALTHY)) | (
        (F.col("response_health") == HEALTHY) & (F.col("aspirational_response_health") == UNHEALTHY)
    )
    rows = metrics.where(gap)
    labels = ["eb_health", "aspirational_eb_health", "response_health", "aspirational_response_health"]
    means = {"_std": "eb_actual_consumed_percent", "_asp": "aspirational_eb_actual_consumed_percent", **_BURN["means"]}
    return with_labels(rows, _same(labels), means=means, maxima=_BURN["maxima"]).select(
        "service_name", *labels, zero_if_null(F.col("_std")).alias("std_eb_consumed"),
        zero_if_null(F.col("_asp")).alias("asp_eb_consumed"), zero_if_null(_burn()).alias("avg_burn_rate"),
    )


def timeliness_issues(metrics: DataFrame) -> DataFrame:
    """Services with hours that missed the timeliness objective, aggregated over those hours."""
    rows = metrics.where(F.col("timeliness_health") == UNHEALTHY)
    labels = ["timeliness_health", "response_health"]
    means = {"avg_timeliness_consumed": "timeliness_consumed_percent", "avg_p95": "percentile_95", "avg_error_rate": "error_rate"}
    return with_labels(rows, _same(labels), means=means).select(
        "service_name", *labels, *(zero_if_null(F.col(c)).alias(c) for c in means))


def breach_vs_error(metrics: DataFrame, service: str | None = None) -> DataFrame:
    """Latency problem, reliability problem or balanced, from mean breach rate vs mean error rate."""
    df = metrics if service is None else metrics.where(F.col(SERVICE) == F.lit(service))
    agg = _by_service(
        df,
        mean("response_error_rate").alias("_breach"),
        mean("error_rate").alias("_error"),
        mean("percentile_95").alias("_p95"),
        mean("response_breach_count").alias("_breach_count"),
        mean("error_count").alias("_error_count"),
    )
    issue = (
        F.when(F.col("_breach") > F.col("_error"), F.lit("LATENCY_ISSUE"))
        .when(F.col("_error") > F.col("_breach"), F.lit("RELIABILITY_ISSUE"))
        .otherwise(F.lit("BALANCED"))
    )
    return agg.select(
        "service_name",
        zero_if_null(F.col("_breach")).alias("avg_breach_rate"),
        zero_if_null(F.col("_error")).alias("avg_error_rate"),
        F.coalesce(to_long("_breach_count"), F.lit(0).cast("long")).alias("avg_breach_count"),
        F.coalesce(to_long("_error_count"), F.lit(0).cast("long")).alias("avg_error_count"),
        zero_if_null(F.col("_p95")).alias("avg_p95"),
        issue.alias("issue_type"),
    ).orderBy(F.desc("avg_breach_rate"), F.asc("service_name"))


def budget_exhausted(metrics: DataFrame) -> DataFrame:
    """Services with hours over their error budget, aggregated over those hours, highest burn first."""
    over = (num("eb_actual_consumed_percent") >= 100) | (F.col("eb_left_count") < 0)
    rows = metrics.where(over)
    means = {**_same(["eb_actual_consumed_percent", "eb_left_count", "aspirational_eb_actual_consumed_percent"]), **_BURN["means"]}
    agg = with_labels(rows, _same(["eb_health"]), means=means, sums={"_requests": "total_count"}, maxima=_BURN["maxima"])
    whole = lambda c: F.coalesce(to_long(c), F.lit(0).cast("long"))
    return agg.select(
        "service_name",
        zero_if_null(F.col("eb_actual_consumed_percent")).alias("eb_actual_consumed_percent"),
        whole("eb_left_count").alias("eb_left_count"),
        zero_if_null(F.col("aspirational_eb_actual_consumed_percent")).alias("aspirational_eb_actual_consumed_percent"),
        zero_if_null(_burn()).alias("burn_rate"),
        "eb_health",
        zero_if_null(F.col("_error_rate")).alias("avg_error_rate"),
        whole("_requests").alias("total_requests"),
    ).orderBy(F.desc("burn_rate"), F.asc("service_name"))


def _dimensions(kind: str, value: str) -> dict[str, Column]:
    """For each health dimension, the column whose maximum tells whether it ever had that value."""
    return {f"_{d}_{value}": _is(f"{d}_{kind}", value) for d in DIMENSIONS}


def _number(dimensions: dict[str, Column]) -> Column:
    return sum((F.col(c) for c in dimensions), F.lit(0)).cast("int")


def composite_health(metrics: DataFrame) -> DataFrame:
    """Score = share of the five health dimensions that were healthy at least once."""
    healthy = _dimensions("health", HEALTHY)
    agg = with_labels(
        metrics, _same([f"{d}_health" for d in DIMENSIONS]), means=_BURN["means"], maxima={**_BURN["maxima"], **healthy})
    return agg.withColumns({"healthy_dimensions": _number(healthy), "avg_burn_rate": zero_if_null(_burn())}).select(
        "service_name",
        "healthy_dimensions",
        (F.col("healthy_dimensions") / F.lit(5.0) * F.lit(100.0)).alias("health_score"),
        "eb_health",
        "response_health",
        "timeliness_health",
        "aspirational_eb_health",
        "aspirational_response_health",
        "avg_burn_rate",
    ).orderBy(F.desc("avg_burn_rate"), F.asc("service_name"))


def severity_heatmap(metrics: DataFrame) -> DataFrame:
    """How many dimensions were ever red and how many ever green (0 to 5 each)."""
    red, green = _dimensions("severity", RED), _dimensions("severity", GREEN)
    labels = ["response_severity", "eb_severity", "timeliness_severity"]
    agg = with_labels(metrics, _same(labels), means=_BURN["means"], maxima={**_BURN["maxima"], **red, **green})
    return agg.select(
        "service_name", _number(red).alias("red_count"), _number(green).alias("green_count"), *labels,
        zero_if_null(_burn()).alias("avg_burn_rate"),
    ).orderBy(F.desc("avg_burn_rate"), F.asc("service_name"))


def governance_status(metrics: DataFrame) -> DataFrame:
    """Burn rate, representative budget label and greatest latency label of every service.

    The latency label is the string maximum ('WARNING' > 'UNHEALTHY' > 'HEALTHY' > '').
    """
    agg = with_labels(metrics, _same(["eb_health"]), greatest=_same(["response_health"]), **_BURN)
    return agg.select("service_name", zero_if_null(_burn()).alias("avg_burn_rate"), "eb_health", "response_health").orderBy(F.desc("avg_burn_rate"), F.asc("service_name"))


def top_by_burn_rate(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Services burning their error budget fastest; services without a target drop out."""
    means = {"_consumed": "eb_actual_consumed_percent", "_left": "eb_left_percent", **_BURN["means"]}
    return with_labels(metrics, _same(["eb_health"]), means=means, maxima=_BURN["maxima"]).select(
        "service_name", _burn().alias("avg_burn_rate"), zero_if_null(F.col("_consumed")).alias("avg_eb_consumed"),
        zero_if_null(F.col("_left")).alias("avg_eb_left"), zero_if_null(F.col("_error_rate")).alias("avg_error_rate"), "eb_health",
    ).where("avg_burn_rate > 0").orderBy(F.desc("avg_burn_rate"), F.asc("service_name")).limit(limit)


def top_by_volume(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Busiest services by total requests, with mean error rate and latency."""
    agg = _by_service(
        metrics,
        total("total_count").alias("_requests"),
        zero_if_null(mean("error_rate")).alias("avg_error_rate"),
        zero_if_null(mean("avg_response_time")).alias("avg_response_time"),
    )
    return (
        agg.orderBy(F.desc_nulls_last("_requests"), F.asc("service_name"))
        .limit(limit)
        .select(
            "service_name",
            to_long("_requests").alias("total_requests"),
            "avg_error_rate",
            "avg_response_time",
        )
    )


def slowest_services(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Slowest services by mean p99 latency, falling back to mean latency.

    ``slo_met`` tests that ranking value against the largest latency target,
    so it can disagree with current_sli, which tests the mean latency.
    """
    agg = _by_service(
        metrics,
        mean("avg_response_time").alias("_rt"),
        mean("percentile_50").alias("avg_response_time_p50"),
        mean("percentile_95").alias("avg_response_time_p95"),
        mean("percentile_99").alias("avg_response_time_p99"),
        F.max(num("response_slo")).alias("_target"),
        total("total_count").alias("_requests"),
    )
    v = F.coalesce(F.col("avg_response_time_p99"), F.col("_rt"))
    return (
        agg.withColumn("_v", v)
        .orderBy(F.desc_nulls_last("_v"), F.asc("service_name"))
        .limit(limit)
        .select(
            "service_name",
            zero_if_null(F.col("_rt")).alias("avg_response_time"),
            "avg_response_time_p50",
            "avg_response_time_p95",
            "avg_response_time_p99",
            F.coalesce(F.col("_target"), F.lit(1.0)).alias("response_slo_target"),
            to_long("_requests").alias("total_requests"),
            F.coalesce(F.col("_v") <= F.col("_target"), F.lit(True)).alias("slo_met"),
        )
    )


def error_prone_services(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Services with the highest mean error rate (above zero), with totals and compliance."""
    agg = _by_service(
        metrics,
        mean("error_rate").alias("avg_error_rate"),
        total("error_count").alias("_errors"),
        total("total_count").alias("_requests"),
        F.max(num("short_target_slo")).alias("_target"),
    )
    return (
        agg.where(F.col("avg_error_rate") > 0)
        .orderBy(F.desc("avg_error_rate"), F.asc("service_name"))
        .limit(limit)
        .select(
            "service_name",
            "avg_error_rate",
            to_long("_errors").alias("total_errors"),
            to_long("_requests").alias("total_requests"),
            zero_if_null(F.col("_target")).alias("error_slo_target"),
            F.coalesce(F.col("avg_error_rate") <= F.col("_target"), F.lit(True)).alias("slo_met"),
        )
    )


def status_bands(metrics: DataFrame) -> DataFrame:
    """Burn-rate, remaining-budget and composite-score bands of each service.

    Bands follow the reading guide; where its ranges touch, the lower band
    takes the shared end of burn (<= 2 warning, <= 5 high risk) and the
    higher band the shared end of budget and score.
    """
    healthy = _dimensions("health", HEALTHY)
    agg = _by_service(
        metrics,
        zero_if_null(burn_rate()).alias("avg_burn_rate"),
        zero_if_null(mean("eb_left_percent")).alias("avg_eb_left"),
        *(F.max(was).alias(name) for name, was in healthy.items()),
    )
    burn, left = F.col("avg_burn_rate"), F.col("avg_eb_left")
    score = _number(healthy) / F.lit(5.0) * F.lit(100.0)
    return agg.select(
        "service_name",
        "avg_burn_rate",
        F.when(burn < 1, "healthy").when(burn <= 2, "warning").when(burn <= 5, "high_risk")
        .otherwise("critical").alias("burn_band"),
        "avg_eb_left",
        F.when(left > 50, "healthy").when(left >= 20, "warning").when(left >= 10, "high_risk")
        .when(left > 0, "critical").otherwise("exhausted").alias("budget_band"),
        score.alias("health_score"),
        F.when(score >= 90, "excellent").when(score >= 70, "good").when(score >= 50, "fair")
        .when(score >= 30, "poor").otherwise("critical").alias("score_band"),
    ).orderBy("service_name")

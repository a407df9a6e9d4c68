"""Service-level objective compliance, error budgets and burn rates.

All reports cover every service in one grouped plan: a pruned scan, a partial
aggregate on each input partition, one shuffle on the service name and the
final aggregate.  A trailing window is a filter before that aggregate, so it
is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.columns import (
    SERVICE,
    TS,
    fixed,
    mean,
    num,
    reasons,
    to_long,
    total,
)
from budgetlens.operators.labelled import with_labels
from budgetlens.sources.tables import hours, minutes, trailing

# Output columns of current_sli, in order.
SLI_COLUMNS = [
    "service_name",
    "last_update",
    "avg_success_rate",
    "avg_error_rate",
    "avg_response_time",
    "avg_response_time_p50",
    "avg_response_time_p95",
    "avg_response_time_p99",
    "total_requests",
    "total_errors",
    "error_slo_target",
    "response_slo_target",
    "error_slo_met",
    "response_slo_met",
    "overall_slo_met",
]


#: The aggregates behind current_sli (all history): output column to fact column.
SLI_MEANS = {
    "avg_success_rate": "success_rate",
    "avg_error_rate": "error_rate",
    "avg_response_time": "avg_response_time",
    "avg_response_time_p50": "percentile_50",
    "avg_response_time_p95": "percentile_95",
    "avg_response_time_p99": "percentile_99",
}
SLI_SUMS = {"_requests": "total_count", "_errors": "error_count"}
SLI_MAXIMA = {"error_slo_target": "short_target_slo", "response_slo_target": "response_slo"}


def sli_aggregates() -> list[Column]:
    return [
        F.max(TS).alias("last_update"),
        *(mean(c).alias(name) for name, c in SLI_MEANS.items()),
        *(total(c).alias(name) for name, c in SLI_SUMS.items()),
        *(F.max(num(c)).alias(name) for name, c in SLI_MAXIMA.items()),
    ]


def sli_finish(df: DataFrame) -> DataFrame:
    """Compliance flags and truncated totals on top of ``sli_aggregates``."""
    error_met = F.coalesce(F.col("avg_error_rate") <= F.col("error_slo_target"), F.lit(False))
    response_met = F.coalesce(
        F.col("avg_response_time") <= F.col("response_slo_target"), F.lit(False)
    )
    return (
        df.withColumn("total_requests", to_long("_requests"))
        .withColumn("total_errors", to_long("_errors"))
        .withColumn("error_slo_met", error_met)
        .withColumn("response_slo_met", response_met)
        .withColumn("overall_slo_met", error_met & response_met)
    )


def current_sli(metrics: DataFrame, service: str | None = None) -> DataFrame:
    """Per-service indicators over all history, with targets and compliance, busiest first.

    Means are unweighted means of the hourly values; error compliance is the
    mean error rate against the largest error target, latency compliance the
    mean latency against the largest latency target.
    """
    df = metrics
    if service is not None:
        df = df.where(F.col(SERVICE) == F.lit(service))
    agg = df.groupBy(F.col(SERVICE).alias("service_name")).agg(*sli_aggregates())
    return (
        sli_finish(agg)
        .select(*SLI_COLUMNS)
        .orderBy(F.desc("total_requests"), F.asc("service_name"))
    )


def slo_violations(metrics: DataFrame) -> DataFrame:
    """Services failing their error or latency objective, with readable reasons."""
    sli = current_sli(metrics)
    why = reasons(
        (
            ~F.col("error_slo_met"),
            F.concat(
                F.lit("Error rate "), fixed(F.col("avg_error_rate"), 2),
                F.lit("% exceeds target "), fixed(F.col("error_slo_target"), 2), F.lit("%"),
            ),
        ),
        (
            ~F.col("response_slo_met"),
            F.concat(
                F.lit("Response time "), fixed(F.col("avg_response_time"), 3),
                F.lit("s exceeds target "), fixed(F.col("response_slo_target"), 3), F.lit("s"),
            ),
        ),
    )
    return sli.where(~F.col("overall_slo_met")).select(
        "service_name",
        why.alias("violations"),
        F.col("avg_error_rate").alias("error_rate"),
        F.col("avg_response_time").alias("response_time"),
        "total_requests",
    )


def window_sums(prefix: str, rows: Column | None = None) -> dict[str, Column]:
    """Row count, requests and errors of a window; ``rows`` tells which rows are in it (all by default)."""
    of_window = {f"{prefix}_rows": F.lit(1), f"{prefix}_R": F.col("total_count"), f"{prefix}_E": F.col("error_count")}
    return of_window if rows is None else {name: F.when(rows, c) for name, c in of_window.items()}


def error_budget_columns(window_hours: int, prefix: str = "") -> list[Column]:
    """error_budget's output columns from ``window_sums`` and the window's target (same prefix).

    All are null for a service without rows in the window.
    """
    present = F.col(f"{prefix}_rows") > 0
    R, E, target = F.col(f"{prefix}_R"), F.col(f"{prefix}_E"), F.col(f"{prefix}_target")
    budget = target / F.lit(100.0) * R
    remaining = budget - E
    consumed = F.when(budget > 0, E / budget * F.lit(100.0)).otherwise(F.lit(0.0))
    status = F.when(remaining > 0, F.lit("healthy")).otherwise(F.lit("budget_exceeded"))
    cols = [
        ("time_window_hours", F.lit(window_hours).cast("int")),
        ("total_requests", to_long(R)),
        ("total_errors", to_long(E)),
        ("error_slo_target_percent", target),
        ("error_budget", budget),
        ("errors_consumed", to_long(E)),
        ("budget_remaining", remaining),
        ("budget_consumed_percent", consumed),
        ("status", status),
    ]
    return [F.when(present, c).alias(name) for name, c in cols]


def burn_window_columns(window_minutes: int, prefix: str = "") -> list[Column]:
    """burn_rate_window's output columns from ``window_sums`` and the window's target (same prefix)."""
    present = F.col(f"{prefix}_rows") > 0
    R, E, target = F.col(f"{prefix}_R"), F.col(f"{prefix}_E"), F.col(f"{prefix}_target")
    actual = F.when(R != 0, E / R * F.lit(100.0)).otherwise(F.lit(0.0))
    burn = F.when(target > 0, actual / target).otherwise(F.lit(0.0))
    severity = (
        F.when(burn < 1, F.lit("healthy"))
        .when(burn < 2, F.lit("warning"))
        .when(burn < 10, F.lit("critical"))
        .otherwise(F.lit("emergency"))
    )
    cols = [
        ("time_window_minutes", F.lit(window_minutes).cast("int")),
        ("actual_error_rate", actual),
        ("error_slo_target", target),
        ("burn_rate", burn),
        ("severity", severity),
        ("total_requests", to_long(R)),
        ("total_errors", to_long(E)),
    ]
    return [F.when(present, c).alias(name) for name, c in cols]


def _trailing(metrics: DataFrame, span: Column, as_of, service: str | None) -> DataFrame:
    df = metrics.where(trailing(metrics, span, as_of))
    if service is not None:
        df = df.where(F.col(SERVICE) == F.lit(service))
    return df


def error_budget(metrics: DataFrame, window_hours: int = 4, service: str | None = None,
                 as_of=None) -> DataFrame:
    """Error budget of each service over the trailing hours.

    The budget is the representative error target (a percentage) of the
    requests in the window; consumption is the errors in the window.  The
    window ends at ``as_of``, by default the table's latest timestamp.
    """
    df = _trailing(metrics, hours(window_hours), as_of, service)
    agg = with_labels(df, {"w_target": "short_target_slo"}, sums=window_sums("w"))
    return agg.select("service_name", *error_budget_columns(window_hours, "w"))


def burn_rate_window(metrics: DataFrame, window_minutes: int = 30, service: str | None = None,
                     as_of=None) -> DataFrame:
    """Request-weighted error rate and burn rate over the trailing minutes, with severity.

    Unlike the aggregate burn rate of the ranking reports, this one weights
    by requests and is not multiplied by 100.
    """
    df = _trailing(metrics, minutes(window_minutes), as_of, service)
    agg = with_labels(df, {"w_target": "short_target_slo"}, sums=window_sums("w"))
    return agg.select("service_name", *burn_window_columns(window_minutes, "w"))


def health_overview(metrics: DataFrame) -> DataFrame:
    """One-row fleet overview of healthy, degraded and violated services.

    Healthy: mean error rate and mean latency within their largest targets.
    Degraded: otherwise, if either exceeds 80 % of its target.  Violated: the
    rest (unreachable with ordinary numbers, kept for fidelity).
    """
    per_service = metrics.groupBy(SERVICE).agg(
        mean("error_rate").alias("m_e"),
        mean("avg_response_time").alias("m_r"),
        F.max(num("short_target_slo")).alias("t_e"),
        F.max(num("response_slo")).alias("t_r"),
        total("total_count").alias("R"),
        total("error_count").alias("E"),
    )
    healthy = F.coalesce(F.col("m_e") <= F.col("t_e"), F.lit(False)) & F.coalesce(
        F.col("m_r") <= F.col("t_r"), F.lit(False)
    )
    degraded = ~healthy & (
        F.coalesce(F.col("m_e") > F.lit(0.8) * F.col("t_e"), F.lit(False))
        | F.coalesce(F.col("m_r") > F.lit(0.8) * F.col("t_r"), F.lit(False))
    )
    overview = per_service.agg(
        F.count(F.lit(1)).alias("total_services"),
        F.count_if(healthy).alias("healthy_services"),
        F.count_if(degraded).alias("degraded_services"),
        F.count_if(~healthy & ~degraded).alias("violated_services"),
        F.coalesce(to_long(F.sum("R")), F.lit(0)).alias("total_requests"),
        F.coalesce(to_long(F.sum("E")), F.lit(0)).alias("total_errors"),
    )
    return overview.select(
        "total_services",
        "healthy_services",
        "degraded_services",
        "violated_services",
        "total_requests",
        "total_errors",
        F.when(F.col("total_requests") > 0,
               F.col("total_errors") / F.col("total_requests") * F.lit(100.0))
        .otherwise(F.lit(0.0)).alias("overall_error_rate"),
        F.when(F.col("total_services") > 0,
               F.col("healthy_services") / F.col("total_services") * F.lit(100.0))
        .otherwise(F.lit(0.0)).alias("health_percentage"),
    )


def service_summary(metrics: DataFrame, budget_hours: int = 4, burn_minutes: int = 30,
                    as_of=None) -> DataFrame:
    """One flat record per service: indicators, targets, compliance, budget and burn.

    The all-history indicators, the window sums of the trailing error budget
    and burn rate and the two windows' representative targets come out of one
    scan with conditional aggregates.  ``eb_`` columns
    are null for a service with no row in the budget window, ``br_`` columns
    for one with no row in the burn window.
    """
    in_budget = trailing(metrics, hours(budget_hours), as_of)
    in_burn = trailing(metrics, minutes(burn_minutes), as_of)
    agg = with_labels(
        metrics, {"eb_target": "short_target_slo", "br_target": "short_target_slo"}, within={"eb_target": in_budget, "br_target": in_burn},
        means=SLI_MEANS, sums={**SLI_SUMS, **window_sums("eb", in_budget), **window_sums("br", in_burn)}, maxima=SLI_MAXIMA)
    sli = sli_finish(agg)
    eb = [c.alias(f"eb_{name}") for c, name in zip(
        error_budget_columns(budget_hours, "eb"),
        ["time_window_hours", "total_requests", "total_errors", "error_slo_target_percent",
         "error_budget", "errors_consumed", "budget_remaining", "budget_consumed_percent",
         "status"])]
    br = [c.alias(f"br_{name}") for c, name in zip(
        burn_window_columns(burn_minutes, "br"),
        ["time_window_minutes", "actual_error_rate", "error_slo_target", "burn_rate",
         "severity", "total_requests", "total_errors"])]
    return sli.select(
        "service_name",
        F.col("avg_success_rate").alias("success_rate"),
        F.col("avg_error_rate").alias("error_rate"),
        F.col("avg_response_time").alias("response_time_avg"),
        F.col("avg_response_time_p50").alias("response_time_p50"),
        F.col("avg_response_time_p95").alias("response_time_p95"),
        F.col("avg_response_time_p99").alias("response_time_p99"),
        "total_requests",
        F.col("error_slo_target").alias("error_rate_target"),
        F.col("response_slo_target").alias("response_time_target"),
        "error_slo_met",
        "response_slo_met",
        "overall_slo_met",
        *eb,
        *br,
    )


def product_rollup(metrics: DataFrame) -> DataFrame:
    """Service-level figures rolled up per product (``sre_product``) for owners of many services.

    Columns: sre_product, services (distinct names), hours (rows), total
    requests and errors (truncated sums), error_rate (request-weighted:
    errors over requests x 100, 0 without traffic), avg_error_rate
    (unweighted mean of the hourly rates), unhealthy_hours (error budget
    labelled UNHEALTHY) and breached_hours (budget or latency breached).
    """
    agg = metrics.groupBy("sre_product").agg(
        F.count_distinct(SERVICE).alias("services"),
        F.count(F.lit(1)).alias("hours"),
        total("total_count").alias("_r"),
        total("error_count").alias("_e"),
        mean("error_rate").alias("avg_error_rate"),
        F.count_if(F.col("eb_health") == "UNHEALTHY").alias("unhealthy_hours"),
        F.count_if(F.col("eb_or_response_breached")).alias("breached_hours"),
    )
    return agg.select(
        "sre_product",
        "services",
        "hours",
        to_long("_r").alias("total_requests"),
        to_long("_e").alias("total_errors"),
        F.when(F.col("_r") > 0, F.col("_e") / F.col("_r") * F.lit(100.0)).otherwise(F.lit(0.0))
        .alias("error_rate"),
        "avg_error_rate",
        "unhealthy_hours",
        "breached_hours",
    ).orderBy("sre_product")

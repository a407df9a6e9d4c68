"""A one-row daily digest combining several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.columns import SERVICE, TS, burn_rate, mean, num
from budgetlens.operators.risk import predict_issues
from budgetlens.operators.trends import degrading_services


def fleet_digest(metrics: DataFrame) -> DataFrame:
    """Fleet health, violations, degradation, predicted issues and the fastest-burning service.

    Every part runs with its defaults over the whole table.  Health counts,
    violations, the top burner and the anchor all come from one per-service
    aggregate (a service violates its objectives exactly when it is not
    healthy); degradation and predictions are their own reports, counted.
    The one-row parts are cross-joined into the digest.
    """
    per_service = metrics.groupBy(F.col(SERVICE).alias("service_name")).agg(
        F.max(TS).alias("last"),
        mean("error_rate").alias("m_e"),
        mean("avg_response_time").alias("m_r"),
        F.max(num("short_target_slo")).alias("t_e"),
        F.max(num("response_slo")).alias("t_r"),
        burn_rate().alias("burn"),
    )
    healthy = F.coalesce(F.col("m_e") <= F.col("t_e"), F.lit(False)) & F.coalesce(
        F.col("m_r") <= F.col("t_r"), F.lit(False)
    )
    degraded = ~healthy & (
        F.coalesce(F.col("m_e") > F.lit(0.8) * F.col("t_e"), F.lit(False))
        | F.coalesce(F.col("m_r") > F.lit(0.8) * F.col("t_r"), F.lit(False))
    )
    burning = F.col("burn") > 0
    fleet = per_service.agg(
        F.max("last").alias("as_of"),
        F.count(F.lit(1)).alias("total_services"),
        F.count_if(healthy).alias("healthy_services"),
        F.count_if(degraded).alias("degraded_services"),
        F.count_if(~healthy).alias("violating_services"),
        F.min_by(F.col("service_name"), F.when(burning, F.struct(-F.col("burn"), F.col("service_name"))))
        .alias("top_burn_service"),
        F.max(F.when(burning, F.col("burn"))).alias("top_burn_rate"),
    )
    degrading = degrading_services(metrics).agg(
        F.count(F.lit(1)).alias("degrading_services"),
        F.count_if(F.col("severity") == "critical").alias("critical_degrading"),
    )
    predicted = predict_issues(metrics).agg(F.count(F.lit(1)).alias("predicted_issues"))
    digest = fleet.crossJoin(degrading).crossJoin(predicted)
    return digest.select(
        "as_of",
        F.col("total_services").cast("long"),
        F.col("healthy_services").cast("long"),
        F.col("degraded_services").cast("long"),
        F.col("violating_services").cast("long"),
        F.col("degrading_services").cast("long"),
        F.col("critical_degrading").cast("long"),
        F.col("predicted_issues").cast("long"),
        "top_burn_service",
        "top_burn_rate",
    )

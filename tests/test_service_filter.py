"""An optional service filter gives exactly that service's rows of the unfiltered report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from budgetlens.operators import error_codes, health, slo, table_reports, trends
from budgetlens.sources.tables import read_metrics, read_table

from .compare import _norm
from .conftest import data_dir

REPORTS = {
    "current_sli": slo.current_sli,
    "error_budget": slo.error_budget,
    "burn_rate_window": slo.burn_rate_window,
    "breach_vs_error": health.breach_vs_error,
    "volume_series": trends.volume_series,
    "volume_summary": trends.volume_summary,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_filter_equals_slice_of_full_report(spark, name):
    m = read_metrics(spark, data_dir("sf0.01"))
    report = REPORTS[name]
    busiest = m.groupBy("transaction_name").count().orderBy(F.desc("count")).first()[0]
    full = [_norm(tuple(r)) for r in report(m).where(F.col("service_name") == busiest).collect()]
    only = [_norm(tuple(r)) for r in report(m, service=busiest).collect()]
    assert sorted(full, key=repr) == sorted(only, key=repr)


def test_service_logs_filters_inclusive_range(spark):
    m = read_metrics(spark, data_dir("sf0.01"))
    first = m.orderBy("timestamp").where(F.col("timestamp") > F.lit(0).cast("timestamp")).first()
    name, t = first["transaction_name"], first["timestamp"]
    rows = table_reports.service_logs(m, service=name, start=t, end=t).collect()
    want = m.where((F.col("transaction_name") == name) & (F.col("timestamp") == F.lit(t))).count()
    assert len(rows) == want >= 1
    assert all(r["service_name"] == name and r["record_time"] == t for r in rows)


def test_error_code_distribution_service_filter_keeps_table_anchor(spark):
    logs = read_table(spark, data_dir("sf0.01"), "error_logs")
    latest = logs.agg(F.max("record_time")).first()[0]
    other = logs.where(F.col("record_time") < F.lit(latest) - F.expr("INTERVAL 2 DAYS")) \
        .select("service_name").first()[0]
    recent = logs.where(F.col("record_time") >= F.lit(latest) - F.expr("INTERVAL 30 MINUTES"))
    has_recent = recent.where(F.col("service_name") == other).count() > 0
    rows = error_codes.error_code_distribution(logs, service=other).collect()
    assert bool(rows) == has_recent

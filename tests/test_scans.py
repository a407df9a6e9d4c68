"""Reports with representative labels or targets read the metrics table once."""

from __future__ import annotations

import pytest

from budgetlens.operators import health, slo, table_reports, trends
from budgetlens.sources.tables import read_metrics, read_table

from .conftest import data_dir

SMALL = data_dir("sf0.001")


def scans(df) -> int:
    """Scans of the whole table in the plan; subqueries that only look up the latest time are not counted."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    return sum("application_name" in leaves.apply(i).relation().schema().treeString() for i in range(leaves.size()))


@pytest.mark.parametrize("report", [
    health.aspirational_gap, health.timeliness_issues, health.budget_exhausted, health.composite_health, health.severity_heatmap,
    health.governance_status, health.top_by_burn_rate, table_reports.high_budget_consumers, slo.error_budget, slo.burn_rate_window, slo.service_summary,
])
def test_labels_and_numbers_come_from_one_scan(spark, report):
    assert scans(report(read_metrics(spark, SMALL))) == 1


def test_watchlists_read_the_metrics_once(spark):
    assert scans(trends.compare_services(read_metrics(spark, SMALL), read_table(spark, SMALL, "service_watchlists"))) == 1

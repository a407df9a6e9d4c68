"""Every report that has reference SQL returns what that SQL returns, on clean and odd tables."""

from __future__ import annotations

import pytest

from budgetlens.operators import reference_sql
from budgetlens.plans import jobs

from .compare import assert_same_rows
from .conftest import data_dir

# Reports with a fixed row order, and the columns that order is stated on.
ORDER_KEYS = {
    name: ["service_name"]
    for name in [
        "current_sli", "breach_vs_error", "budget_exhausted", "composite_health",
        "severity_heatmap", "governance_status", "top_by_burn_rate", "top_by_volume",
        "slowest_services", "error_prone_services", "records_per_service",
        "top_error_to_target_ratio", "degrading_services", "predict_issues",
    ]
}
ORDER_KEYS.update({
    "volume_series": ["service_name", "timestamp"],
    "anomalies": ["service_name", "timestamp"],
    "compare_services": ["watchlist_id", "position"],
    "top_errors": ["error_code"],
    "error_details": ["record_time", "service_name"],
})

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    report = getattr(jobs, name)(spark, base)
    assert_same_rows(report, base, SQL[name], order_by=ORDER_KEYS.get(name))

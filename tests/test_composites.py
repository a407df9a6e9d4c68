"""Reports without their own SQL, checked against the reports they combine or approximate."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from budgetlens.operators import export, slo, table_reports, trends
from budgetlens.plans.digest import fleet_digest
from budgetlens.sources.tables import read_metrics

from .compare import _norm, _same
from .conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _rows_by(df, key="service_name"):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_service_summary_combines_the_three_reports(spark, scale):
    m = read_metrics(spark, data_dir(scale))
    summary = _rows_by(slo.service_summary(m))
    sli = _rows_by(slo.current_sli(m))
    budget = _rows_by(slo.error_budget(m, window_hours=4))
    burn = _rows_by(slo.burn_rate_window(m, window_minutes=30))
    assert set(summary) == set(sli)
    for name, row in summary.items():
        s = sli[name]
        assert _same(_norm((row["error_rate"], row["response_time_p99"], row["total_requests"],
                            row["error_rate_target"], row["overall_slo_met"])),
                     _norm((s["avg_error_rate"], s["avg_response_time_p99"], s["total_requests"],
                            s["error_slo_target"], s["overall_slo_met"])))
        for prefix, other in (("eb_", budget.get(name)), ("br_", burn.get(name))):
            cols = {k[len(prefix):]: v for k, v in row.items() if k.startswith(prefix)}
            if other is None:
                assert all(v is None for v in cols.values()), (name, prefix)
            else:
                assert _same(_norm(tuple(cols[k] for k in sorted(cols))),
                             _norm(tuple(other[k] for k in sorted(cols)))), (name, prefix)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_percentiles_are_close_ranks_of_own_values(spark, scale):
    m = read_metrics(spark, data_dir(scale))
    approx = _rows_by(trends.historical_stats_approx(m))
    exact = _rows_by(trends.historical_stats(m))
    table = pq.read_table(os.path.join(data_dir(scale), "transaction_metrics.parquet"),
                          columns=["transaction_name", "error_rate", "avg_response_time"]).to_pandas()
    for name, group in table.groupby("transaction_name"):
        for prefix, col in (("er", "error_rate"), ("rt", "avg_response_time")):
            values = np.sort(group[col].dropna().to_numpy())
            n = len(values)
            for q, label in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
                got = approx[name][f"{prefix}_{label}"]
                if n == 0:
                    assert got is None
                    continue
                ranks = np.nonzero(values == got)[0] + 1
                assert len(ranks) > 0, (name, prefix, label)
                assert np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1, (name, prefix, label)
        same = [c for c in exact[name] if not c.endswith(("_p50", "_p95", "_p99"))]
        assert _same(_norm(tuple(approx[name][c] for c in same)), _norm(tuple(exact[name][c] for c in same)))


def _parse_ts(text):
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("scale", SCALES)
def test_exported_json_parses_back_to_the_report(spark, scratch, scale):
    m = read_metrics(spark, data_dir(scale))
    report = slo.current_sli(m)
    written = export.export_json(report, os.path.join(scratch, "export"))
    files = [f for f in os.listdir(os.path.join(scratch, "export")) if f.startswith("part-")]
    assert files
    parsed = [json.loads(r["json"]) for r in written.collect()]
    assert all(list(p) == report.columns for p in parsed)
    back = {p["service_name"]: p for p in parsed}
    for row in report.collect():
        p = back[row["service_name"]]
        for c in report.columns:
            want = row[c]
            if isinstance(want, dt.datetime):
                assert _parse_ts(p[c]) == want
            elif isinstance(want, float) and not math.isfinite(want):
                assert p[c] is None
            else:
                assert _same(_norm(p[c]), _norm(want)), c


def test_export_writes_nulls_nested_values_and_non_finite_as_null(spark):
    # Made-up report row for the test.
    df = spark.createDataFrame(
        [("a", None, float("nan"), [1.5, float("inf")], dt.datetime(2026, 1, 2, 3, 4, 5))],
        "name string, missing double, bad double, xs array<double>, at timestamp",
    )
    (record,) = [json.loads(r["json"]) for r in export.report_json(df).collect()]
    assert record == {"name": "a", "missing": None, "bad": None, "xs": [1.5, None],
                      "at": "2026-01-02T03:04:05.000000Z"}


def test_adhoc_sql_documented_queries(spark):
    m = read_metrics(spark, data_dir("sf0.01"))
    ratio = table_reports.adhoc_sql(
        m,
        """SELECT service_name,
                  try_divide(avg(CASE WHEN isnan(error_rate) THEN NULL ELSE error_rate END),
                             max(CASE WHEN isnan(short_target_slo) THEN NULL ELSE short_target_slo END))
                      AS burn_rate
           FROM transaction_metrics GROUP BY service_name
           ORDER BY burn_rate DESC NULLS LAST, service_name LIMIT :n""",
        args={"n": 10},
    )
    assert [tuple(r) for r in ratio.collect()] == [
        tuple(r) for r in table_reports.top_error_to_target_ratio(m).collect()
    ]
    consumers = table_reports.adhoc_sql(
        m,
        "SELECT service_name FROM transaction_metrics GROUP BY service_name "
        "HAVING avg(CASE WHEN isnan(eb_consumed_percent) THEN NULL ELSE eb_consumed_percent END) > 80",
    )
    assert {r[0] for r in consumers.collect()} == {
        r["service_name"] for r in table_reports.high_budget_consumers(m).collect()
    }

"""Each ready-made job returns its documented columns, in order, with their Spark types."""

from __future__ import annotations

import pytest

from budgetlens.plans import jobs

from .conftest import data_dir

# Output schema of every job, as "name type, ..." in column order.
SCHEMAS = {
    "anomalies": "service_name string, timestamp timestamp, anomaly_type array<string>, error_rate double, error_rate_zscore double, response_time double, response_time_zscore double",
    "aspirational_gap": "service_name string, eb_health string, aspirational_eb_health string, response_health string, aspirational_response_health string, std_eb_consumed double, asp_eb_consumed double, avg_burn_rate double",
    "breach_vs_error": "service_name string, avg_breach_rate double, avg_error_rate double, avg_breach_count bigint, avg_error_count bigint, avg_p95 double, issue_type string",
    "budget_exhausted": "service_name string, eb_actual_consumed_percent double, eb_left_count bigint, aspirational_eb_actual_consumed_percent double, burn_rate double, eb_health string, avg_error_rate double, total_requests bigint",
    "burn_rate_window": "service_name string, time_window_minutes int, actual_error_rate double, error_slo_target double, burn_rate double, severity string, total_requests bigint, total_errors bigint",
    "budget_forecast": "service_name string, errors_so_far double, month_budget double, budget_used_percent double, errors_per_day double, days_left double, status string",
    "daily_rollup": "service_name string, day date, row_count bigint, total_count double, error_count double, error_rate_sum double, error_rate_rows bigint, response_time_sum double, response_time_rows bigint, error_target double, response_target double, burn_rate double",
    "incident_report": "service_name string, started timestamp, ended timestamp, ongoing boolean, breached_hours bigint, error_hours bigint, latency_hours bigint, total_requests bigint, total_errors bigint, logged_errors bigint, top_error_code string",
    "merge_messages": "transaction_name string, transaction_id bigint, timestamp timestamp, action string, rows_replaced bigint, published_at timestamp, total_count double, error_count double, error_rate double, avg_response_time double",
    "error_signatures": "signature string, errors bigint, lines bigint, services bigint, top_error_code string, first_seen timestamp, last_seen timestamp",
    "compare_services": "watchlist_id bigint, position int, service_name string, avg_error_rate double, avg_response_time double, total_requests bigint, total_errors bigint, error_rate_target double, response_time_target double",
    "composite_health": "service_name string, healthy_dimensions int, health_score double, eb_health string, response_health string, timeliness_health string, aspirational_eb_health string, aspirational_response_health string, avg_burn_rate double",
    "current_sli": "service_name string, last_update timestamp, avg_success_rate double, avg_error_rate double, avg_response_time double, avg_response_time_p50 double, avg_response_time_p95 double, avg_response_time_p99 double, total_requests bigint, total_errors bigint, error_slo_target double, response_slo_target double, error_slo_met boolean, response_slo_met boolean, overall_slo_met boolean",
    "degrading_services": "service_name string, error_rate_recent double, error_rate_baseline double, error_rate_change_percent double, response_time_recent double, response_time_baseline double, response_time_change_percent double, response_time_p95_recent double, response_time_p95_baseline double, response_time_p95_change_percent double, response_time_p99_recent double, response_time_p99_baseline double, response_time_p99_change_percent double, total_requests_recent bigint, total_errors_recent bigint, severity string",
    "duplicate_points": "transaction_name string, application_id bigint, transaction_id bigint, timestamp timestamp, copies bigint, load_times bigint, first_loaded timestamp, last_loaded timestamp, identical boolean",
    "error_budget": "service_name string, time_window_hours int, total_requests bigint, total_errors bigint, error_slo_target_percent double, error_budget double, errors_consumed bigint, budget_remaining double, budget_consumed_percent double, status string",
    "error_code_distribution": "error_code string, error_count bigint, share_percent double",
    "error_details": "service_name string, record_time timestamp, error_codes string, error_count bigint, error_details string",
    "error_prone_services": "service_name string, avg_error_rate double, total_errors bigint, total_requests bigint, error_slo_target double, slo_met boolean",
    "export_report_json": "json string",
    "fleet_digest": "as_of timestamp, total_services bigint, healthy_services bigint, degraded_services bigint, violating_services bigint, degrading_services bigint, critical_degrading bigint, predicted_issues bigint, top_burn_service string, top_burn_rate double",
    "governance_status": "service_name string, avg_burn_rate double, eb_health string, response_health string",
    "health_overview": "total_services bigint, healthy_services bigint, degraded_services bigint, violated_services bigint, total_requests bigint, total_errors bigint, overall_error_rate double, health_percentage double",
    "high_budget_consumers": "service_name string, avg_consumed double, health_status string",
    "historical_stats": "service_name string, data_points bigint, first_time timestamp, last_time timestamp, er_mean double, er_std double, er_min double, er_max double, er_p50 double, er_p95 double, er_p99 double, rt_mean double, rt_std double, rt_min double, rt_max double, rt_p50 double, rt_p95 double, rt_p99 double, total_requests bigint, avg_requests_per_period double, peak_requests bigint, min_requests bigint",
    "historical_stats_approx": "service_name string, data_points bigint, first_time timestamp, last_time timestamp, er_mean double, er_std double, er_min double, er_max double, er_p50 double, er_p95 double, er_p99 double, rt_mean double, rt_std double, rt_min double, rt_max double, rt_p50 double, rt_p95 double, rt_p99 double, total_requests bigint, avg_requests_per_period double, peak_requests bigint, min_requests bigint",
    "hourly_patterns": "service_name string, hour int, avg_error_rate double, avg_response_time double, total_count double",
    "ingest_stats": "messages bigint, undecodable_messages bigint, empty_messages bigint, series_points bigint, rows_written bigint, max_points_per_message bigint",
    "ingest_with_rejects": "kafka_partition int, kafka_offset bigint, point_index int, reject_reason string",
    "late_points": "service_name string, rows bigint, late_rows bigint, late_share_percent double, max_lag_hours double, mean_lag_hours double",
    "linear_trend": "service_name string, points bigint, error_rate_slope double, response_time_slope double",
    "list_services": "service_name string",
    "predict_issues": "service_name string, risk_score int, risk_level string, risk_factors array<string>, current_error_rate double, current_response_time double, current_total_requests bigint, error_rate_target double, response_time_target double, error_rate_slope double, response_time_slope double",
    "product_rollup": "sre_product string, services bigint, hours bigint, total_requests bigint, total_errors bigint, error_rate double, avg_error_rate double, unhealthy_hours bigint, breached_hours bigint",
    "publish_responses": "response_id bigint, record_index int, msg_key string, value string",
    "quality_profile": "total_rows bigint, null_error_rate bigint, null_response_time bigint, null_slo_target bigint, zero_request_rows bigint, empty_service_rows bigint, min_time timestamp, max_time timestamp, distinct_days bigint, distinct_services bigint",
    "records_per_service": "service_name string, records bigint",
    "risk_scores": "service_name string, risk_score int, risk_level string, risk_factors array<string>, current_error_rate double, current_response_time double, current_total_requests bigint, error_rate_target double, response_time_target double, error_rate_slope double, response_time_slope double",
    "service_logs": "service_name string, record_time timestamp, total_count double, error_count double, error_rate double, response_time_avg double, response_time_p50 double, response_time_p95 double, response_time_p99 double, target_error_slo_perc double, target_response_slo_sec double",
    "service_summary": "service_name string, success_rate double, error_rate double, response_time_avg double, response_time_p50 double, response_time_p95 double, response_time_p99 double, total_requests bigint, error_rate_target double, response_time_target double, error_slo_met boolean, response_slo_met boolean, overall_slo_met boolean, eb_time_window_hours int, eb_total_requests bigint, eb_total_errors bigint, eb_error_slo_target_percent double, eb_error_budget double, eb_errors_consumed bigint, eb_budget_remaining double, eb_budget_consumed_percent double, eb_status string, br_time_window_minutes int, br_actual_error_rate double, br_error_slo_target double, br_burn_rate double, br_severity string, br_total_requests bigint, br_total_errors bigint",
    "severity_heatmap": "service_name string, red_count int, green_count int, response_severity string, eb_severity string, timeliness_severity string, avg_burn_rate double",
    "slo_violations": "service_name string, violations array<string>, error_rate double, response_time double, total_requests bigint",
    "slowest_services": "service_name string, avg_response_time double, avg_response_time_p50 double, avg_response_time_p95 double, avg_response_time_p99 double, response_slo_target double, total_requests bigint, slo_met boolean",
    "status_bands": "service_name string, avg_burn_rate double, burn_band string, avg_eb_left double, budget_band string, health_score double, score_band string",
    "stream_publish": "response_id bigint, record_index int, msg_key string, value string",
    "time_range": "min_time timestamp, max_time timestamp",
    "timeliness_issues": "service_name string, timeliness_health string, response_health string, avg_timeliness_consumed double, avg_p95 double, avg_error_rate double",
    "top_by_burn_rate": "service_name string, avg_burn_rate double, avg_eb_consumed double, avg_eb_left double, avg_error_rate double, eb_health string",
    "top_by_volume": "service_name string, total_requests bigint, avg_error_rate double, avg_response_time double",
    "top_error_to_target_ratio": "service_name string, burn_rate double",
    "top_errors": "error_code string, total_errors bigint, services bigint, log_lines bigint",
    "volume_series": "service_name string, timestamp timestamp, total_requests bigint, errors bigint, error_rate double, response_time double",
    "volume_summary": "service_name string, total_volume bigint, total_errors bigint, avg_error_rate double, avg_response_time double",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_job_schema(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]

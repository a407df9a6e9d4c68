WITH k AS (
    SELECT transaction_name, application_id, transaction_id, "timestamp",
           count(*) AS copies,
           count(DISTINCT ingestion_time) AS load_times,
           min(ingestion_time) AS first_loaded,
           max(ingestion_time) AS last_loaded,
           count(DISTINCT row(application_name, "alias", timestamp_str, "key", timezone, no_data_found, index_type, sre_product, sum_response_time, avg_response_time, total_count, success_count, error_count, success_rate, error_rate, total_data_points, short_target_slo, eb_allocated_percent, eb_allocated_count, eb_consumed_percent, eb_consumed_count, eb_actual_consumed_percent, eb_left_percent, eb_left_count, aspirational_slo, aspirational_eb_allocated_percent, aspirational_eb_allocated_count, aspirational_eb_consumed_percent, aspirational_eb_consumed_count, aspirational_eb_actual_consumed_percent, aspirational_eb_left_percent, aspirational_eb_left_count, response_breach_count, response_error_rate, response_success_rate, response_slo, response_target_percent, response_allocated_percent, response_allocated_count, response_consumed_percent, response_consumed_count, response_actual_consumed_percent, response_left_percent, response_left_count, aspirational_response_slo, aspirational_response_target_percent, aspirational_response_allocated_percent, aspirational_response_allocated_count, aspirational_response_consumed_percent, aspirational_response_consumed_count, aspirational_response_actual_consumed_percent, aspirational_response_left_percent, aspirational_response_left_count, timeliness_consumed_percent, aspirational_timeliness_consumed_percent, timeliness_health, response_health, eb_health, aspirational_response_health, aspirational_eb_health, timeliness_severity, response_severity, eb_severity, aspirational_response_severity, aspirational_eb_severity, eb_breached, response_breached, eb_or_response_breached, percentile_25, percentile_50, percentile_75, percentile_80, percentile_85, percentile_90, percentile_95, percentile_99)) AS variants
    FROM transaction_metrics
    GROUP BY transaction_name, application_id, transaction_id, "timestamp"
)
SELECT transaction_name, application_id, transaction_id, timezone('UTC', "timestamp") AS "timestamp", copies, load_times,
       timezone('UTC', first_loaded) AS first_loaded, timezone('UTC', last_loaded) AS last_loaded,
       variants = 1 AS identical
FROM k WHERE copies >= 2
ORDER BY transaction_name, application_id, transaction_id, "timestamp"

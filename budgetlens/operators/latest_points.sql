SELECT "transaction_name", "transaction_id", "application_id", "application_name", "alias", timezone('UTC', "timestamp") AS "timestamp", "timestamp_str", "key", "timezone", "no_data_found", "index_type", "sre_product", "sum_response_time", "avg_response_time", "total_count", "success_count", "error_count", "success_rate", "error_rate", "total_data_points", "short_target_slo", "eb_allocated_percent", "eb_allocated_count", "eb_consumed_percent", "eb_consumed_count", "eb_actual_consumed_percent", "eb_left_percent", "eb_left_count", "aspirational_slo", "aspirational_eb_allocated_percent", "aspirational_eb_allocated_count", "aspirational_eb_consumed_percent", "aspirational_eb_consumed_count", "aspirational_eb_actual_consumed_percent", "aspirational_eb_left_percent", "aspirational_eb_left_count", "response_breach_count", "response_error_rate", "response_success_rate", "response_slo", "response_target_percent", "response_allocated_percent", "response_allocated_count", "response_consumed_percent", "response_consumed_count", "response_actual_consumed_percent", "response_left_percent", "response_left_count", "aspirational_response_slo", "aspirational_response_target_percent", "aspirational_response_allocated_percent", "aspirational_response_allocated_count", "aspirational_response_consumed_percent", "aspirational_response_consumed_count", "aspirational_response_actual_consumed_percent", "aspirational_response_left_percent", "aspirational_response_left_count", "timeliness_consumed_percent", "aspirational_timeliness_consumed_percent", "timeliness_health", "response_health", "eb_health", "aspirational_response_health", "aspirational_eb_health", "timeliness_severity", "response_severity", "eb_severity", "aspirational_response_severity", "aspirational_eb_severity", "eb_breached", "response_breached", "eb_or_response_breached", "percentile_25", "percentile_50", "percentile_75", "percentile_80", "percentile_85", "percentile_90", "percentile_95", "percentile_99", timezone('UTC', "ingestion_time") AS "ingestion_time"
FROM transaction_metrics
QUALIFY row_number() OVER (
    PARTITION BY transaction_name, application_id, transaction_id, "timestamp"
    ORDER BY "ingestion_time" DESC, "application_name" DESC, "alias" DESC, "timestamp_str" DESC, "key" DESC, "timezone" DESC, "no_data_found" DESC, "index_type" DESC, "sre_product" DESC, "sum_response_time" DESC, "avg_response_time" DESC, "total_count" DESC, "success_count" DESC, "error_count" DESC, "success_rate" DESC, "error_rate" DESC, "total_data_points" DESC, "short_target_slo" DESC, "eb_allocated_percent" DESC, "eb_allocated_count" DESC, "eb_consumed_percent" DESC, "eb_consumed_count" DESC, "eb_actual_consumed_percent" DESC, "eb_left_percent" DESC, "eb_left_count" DESC, "aspirational_slo" DESC, "aspirational_eb_allocated_percent" DESC, "aspirational_eb_allocated_count" DESC, "aspirational_eb_consumed_percent" DESC, "aspirational_eb_consumed_count" DESC, "aspirational_eb_actual_consumed_percent" DESC, "aspirational_eb_left_percent" DESC, "aspirational_eb_left_count" DESC, "response_breach_count" DESC, "response_error_rate" DESC, "response_success_rate" DESC, "response_slo" DESC, "response_target_percent" DESC, "response_allocated_percent" DESC, "response_allocated_count" DESC, "response_consumed_percent" DESC, "response_consumed_count" DESC, "response_actual_consumed_percent" DESC, "response_left_percent" DESC, "response_left_count" DESC, "aspirational_response_slo" DESC, "aspirational_response_target_percent" DESC, "aspirational_response_allocated_percent" DESC, "aspirational_response_allocated_count" DESC, "aspirational_response_consumed_percent" DESC, "aspirational_response_consumed_count" DESC, "aspirational_response_actual_consumed_percent" DESC, "aspirational_response_left_percent" DESC, "aspirational_response_left_count" DESC, "timeliness_consumed_percent" DESC, "aspirational_timeliness_consumed_percent" DESC, "timeliness_health" DESC, "response_health" DESC, "eb_health" DESC, "aspirational_response_health" DESC, "aspirational_eb_health" DESC, "timeliness_severity" DESC, "response_severity" DESC, "eb_severity" DESC, "aspirational_response_severity" DESC, "aspirational_eb_severity" DESC, "eb_breached" DESC, "response_breached" DESC, "eb_or_response_breached" DESC, "percentile_25" DESC, "percentile_50" DESC, "percentile_75" DESC, "percentile_80" DESC, "percentile_85" DESC, "percentile_90" DESC, "percentile_95" DESC, "percentile_99" DESC
) = 1

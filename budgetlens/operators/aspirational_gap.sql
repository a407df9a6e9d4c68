WITH m AS (
    SELECT transaction_name, "timestamp", ingestion_time,
           eb_health, response_health, timeliness_health, aspirational_eb_health, aspirational_response_health,
           eb_severity, response_severity, timeliness_severity, aspirational_eb_severity, aspirational_response_severity,
           eb_left_count,
           CASE WHEN CAST(success_rate AS VARCHAR) = 'nan' THEN NULL ELSE success_rate END AS success_rate,
           CASE WHEN CAST(error_rate AS VARCHAR) = 'nan' THEN NULL ELSE error_rate END AS error_rate,
           CASE WHEN CAST(avg_response_time AS VARCHAR) = 'nan' THEN NULL ELSE avg_response_time END AS avg_response_time,
           CASE WHEN CAST(percentile_50 AS VARCHAR) = 'nan' THEN NULL ELSE percentile_50 END AS percentile_50,
           CASE WHEN CAST(percentile_95 AS VARCHAR) = 'nan' THEN NULL ELSE percentile_95 END AS percentile_95,
           CASE WHEN CAST(percentile_99 AS VARCHAR) = 'nan' THEN NULL ELSE percentile_99 END AS percentile_99,
           CASE WHEN CAST(total_count AS VARCHAR) = 'nan' THEN NULL ELSE total_count END AS total_count,
           CASE WHEN CAST(error_count AS VARCHAR) = 'nan' THEN NULL ELSE error_count END AS error_count,
           CASE WHEN CAST(short_target_slo AS VARCHAR) = 'nan' THEN NULL ELSE short_target_slo END AS short_target_slo,
           CASE WHEN CAST(response_slo AS VARCHAR) = 'nan' THEN NULL ELSE response_slo END AS response_slo,
           CASE WHEN CAST(eb_actual_consumed_percent AS VARCHAR) = 'nan' THEN NULL ELSE eb_actual_consumed_percent END AS eb_actual_consumed_percent,
           CASE WHEN CAST(aspirational_eb_actual_consumed_percent AS VARCHAR) = 'nan' THEN NULL ELSE aspirational_eb_actual_consumed_percent END AS aspirational_eb_actual_consumed_percent,
           CASE WHEN CAST(eb_consumed_percent AS VARCHAR) = 'nan' THEN NULL ELSE eb_consumed_percent END AS eb_consumed_percent,
           CASE WHEN CAST(eb_left_percent AS VARCHAR) = 'nan' THEN NULL ELSE eb_left_percent END AS eb_left_percent,
           CASE WHEN CAST(response_error_rate AS VARCHAR) = 'nan' THEN NULL ELSE response_error_rate END AS response_error_rate,
           CASE WHEN CAST(response_breach_count AS VARCHAR) = 'nan' THEN NULL ELSE response_breach_count END AS response_breach_count,
           CASE WHEN CAST(timeliness_consumed_percent AS VARCHAR) = 'nan' THEN NULL ELSE timeliness_consumed_percent END AS timeliness_consumed_percent
    FROM transaction_metrics
)
SELECT transaction_name AS service_name,
       first(eb_health ORDER BY "timestamp", eb_health) AS eb_health,
       first(aspirational_eb_health ORDER BY "timestamp", aspirational_eb_health) AS aspirational_eb_health,
       first(response_health ORDER BY "timestamp", response_health) AS response_health,
       first(aspirational_response_health ORDER BY "timestamp", aspirational_response_health) AS aspirational_response_health,
       coalesce(avg(eb_actual_consumed_percent), 0.0) AS std_eb_consumed,
       coalesce(avg(aspirational_eb_actual_consumed_percent), 0.0) AS asp_eb_consumed,
       coalesce(CASE WHEN max(short_target_slo) = 0 THEN NULL ELSE avg(error_rate) / max(short_target_slo) * 100 END, 0.0) AS avg_burn_rate
FROM m
WHERE (eb_health = 'HEALTHY' AND aspirational_eb_health = 'UNHEALTHY')
   OR (response_health = 'HEALTHY' AND aspirational_response_health = 'UNHEALTHY')
GROUP BY transaction_name
ORDER BY service_name

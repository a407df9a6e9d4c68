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
),
g AS (
    SELECT transaction_name AS service_name,
           avg(error_rate) AS avg_error_rate,
           avg(avg_response_time) AS avg_response_time,
           CAST(trunc(sum(total_count)) AS BIGINT) AS total_requests,
           max(short_target_slo) AS error_slo_target,
           max(response_slo) AS response_slo_target
    FROM m GROUP BY transaction_name
),
f AS (
    SELECT *,
           coalesce(avg_error_rate <= error_slo_target, false) AS error_met,
           coalesce(avg_response_time <= response_slo_target, false) AS response_met
    FROM g
)
SELECT service_name,
       list_filter([
           CASE WHEN NOT error_met THEN 'Error rate ' || CASE WHEN avg_error_rate IS NULL OR CAST(avg_error_rate AS VARCHAR) = 'nan' THEN 'nan' ELSE printf('%.2f', round(avg_error_rate, 2)) END || '% exceeds target ' || CASE WHEN error_slo_target IS NULL OR CAST(error_slo_target AS VARCHAR) = 'nan' THEN 'nan' ELSE printf('%.2f', round(error_slo_target, 2)) END || '%' END,
           CASE WHEN NOT response_met THEN 'Response time ' || CASE WHEN avg_response_time IS NULL OR CAST(avg_response_time AS VARCHAR) = 'nan' THEN 'nan' ELSE printf('%.3f', round(avg_response_time, 3)) END || 's exceeds target ' || CASE WHEN response_slo_target IS NULL OR CAST(response_slo_target AS VARCHAR) = 'nan' THEN 'nan' ELSE printf('%.3f', round(response_slo_target, 3)) END || 's' END
       ], lambda x: x IS NOT NULL) AS violations,
       avg_error_rate AS error_rate,
       avg_response_time AS response_time,
       total_requests
FROM f
WHERE NOT (error_met AND response_met)
ORDER BY service_name

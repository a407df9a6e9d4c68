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
s AS (
    SELECT transaction_name,
           avg(error_rate) AS m_e, avg(avg_response_time) AS m_r,
           max(short_target_slo) AS t_e, max(response_slo) AS t_r,
           sum(total_count) AS r, sum(error_count) AS e
    FROM m GROUP BY transaction_name
),
c AS (
    SELECT *,
           coalesce(m_e <= t_e, false) AND coalesce(m_r <= t_r, false) AS healthy,
           NOT (coalesce(m_e <= t_e, false) AND coalesce(m_r <= t_r, false))
               AND (coalesce(m_e > 0.8 * t_e, false) OR coalesce(m_r > 0.8 * t_r, false)) AS degraded
    FROM s
),
o AS (
    SELECT count(*) AS total_services,
           count(*) FILTER (WHERE healthy) AS healthy_services,
           count(*) FILTER (WHERE degraded) AS degraded_services,
           count(*) FILTER (WHERE NOT healthy AND NOT degraded) AS violated_services,
           coalesce(CAST(trunc(sum(r)) AS BIGINT), 0) AS total_requests,
           coalesce(CAST(trunc(sum(e)) AS BIGINT), 0) AS total_errors
    FROM c
)
SELECT total_services, healthy_services, degraded_services, violated_services, total_requests, total_errors,
       CASE WHEN total_requests > 0 THEN total_errors / total_requests * 100 ELSE 0.0 END AS overall_error_rate,
       CASE WHEN total_services > 0 THEN healthy_services / total_services * 100 ELSE 0.0 END AS health_percentage
FROM o

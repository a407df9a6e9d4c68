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
a AS (SELECT max("timestamp") AS as_of FROM transaction_metrics),
w AS (
    SELECT m.*, m."timestamp" >= a.as_of - INTERVAL 7 DAY AS recent
    FROM m, a
    WHERE m."timestamp" >= a.as_of - INTERVAL 14 DAY AND m."timestamp" <= a.as_of
),
g AS (
    SELECT transaction_name AS service_name,
           count(*) FILTER (WHERE recent) AS n_recent,
           count(*) FILTER (WHERE NOT recent) AS n_base,
           avg(error_rate) FILTER (WHERE recent) AS error_rate_recent,
           avg(error_rate) FILTER (WHERE NOT recent) AS error_rate_baseline,
           avg(avg_response_time) FILTER (WHERE recent) AS response_time_recent,
           avg(avg_response_time) FILTER (WHERE NOT recent) AS response_time_baseline,
           avg(percentile_95) FILTER (WHERE recent) AS response_time_p95_recent,
           avg(percentile_95) FILTER (WHERE NOT recent) AS response_time_p95_baseline,
           avg(percentile_99) FILTER (WHERE recent) AS response_time_p99_recent,
           avg(percentile_99) FILTER (WHERE NOT recent) AS response_time_p99_baseline,
           CAST(trunc(sum(total_count) FILTER (WHERE recent)) AS BIGINT) AS total_requests_recent,
           CAST(trunc(sum(error_count) FILTER (WHERE recent)) AS BIGINT) AS total_errors_recent
    FROM w GROUP BY transaction_name
),
c AS (
    SELECT *,
           CASE WHEN error_rate_recent IS NULL OR error_rate_baseline IS NULL THEN NULL WHEN error_rate_baseline = 0 THEN CASE WHEN error_rate_recent > 0 THEN 100.0 ELSE 0.0 END ELSE (error_rate_recent - error_rate_baseline) / error_rate_baseline * 100 END AS error_rate_change_percent,
           CASE WHEN response_time_recent IS NULL OR response_time_baseline IS NULL THEN NULL WHEN response_time_baseline = 0 THEN CASE WHEN response_time_recent > 0 THEN 100.0 ELSE 0.0 END ELSE (response_time_recent - response_time_baseline) / response_time_baseline * 100 END AS response_time_change_percent,
           coalesce(CASE WHEN response_time_p95_recent IS NULL OR response_time_p95_baseline IS NULL THEN NULL WHEN response_time_p95_baseline = 0 THEN CASE WHEN response_time_p95_recent > 0 THEN 100.0 ELSE 0.0 END ELSE (response_time_p95_recent - response_time_p95_baseline) / response_time_p95_baseline * 100 END, 0.0) AS response_time_p95_change_percent,
           coalesce(CASE WHEN response_time_p99_recent IS NULL OR response_time_p99_baseline IS NULL THEN NULL WHEN response_time_p99_baseline = 0 THEN CASE WHEN response_time_p99_recent > 0 THEN 100.0 ELSE 0.0 END ELSE (response_time_p99_recent - response_time_p99_baseline) / response_time_p99_baseline * 100 END, 0.0) AS response_time_p99_change_percent
    FROM g WHERE n_recent > 0 AND n_base > 0
),
d AS (
    SELECT *, greatest(error_rate_change_percent, response_time_change_percent,
                       response_time_p95_change_percent, response_time_p99_change_percent) AS largest
    FROM c
)
SELECT service_name,
       error_rate_recent, error_rate_baseline, error_rate_change_percent,
       response_time_recent, response_time_baseline, response_time_change_percent,
       response_time_p95_recent, response_time_p95_baseline, response_time_p95_change_percent,
       response_time_p99_recent, response_time_p99_baseline, response_time_p99_change_percent,
       total_requests_recent, total_errors_recent,
       CASE WHEN largest > 100 THEN 'critical' WHEN largest > 50 THEN 'warning' ELSE 'minor' END AS severity
FROM d
WHERE coalesce(error_rate_change_percent > 20, false) OR coalesce(response_time_change_percent > 20, false)
   OR response_time_p95_change_percent > 20 OR response_time_p99_change_percent > 20
ORDER BY largest DESC NULLS LAST, service_name

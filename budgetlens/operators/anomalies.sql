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
           avg(error_rate) AS er_mean, stddev_samp(error_rate) AS er_std,
           avg(avg_response_time) AS rt_mean, stddev_samp(avg_response_time) AS rt_std
    FROM m GROUP BY transaction_name
),
z AS (
    SELECT m.transaction_name AS service_name, m."timestamp",
           m.error_rate,
           CASE WHEN m.error_rate IS NULL THEN NULL WHEN s.er_std IS NULL OR s.er_std = 0 THEN 0.0
                ELSE abs(m.error_rate - s.er_mean) / s.er_std END AS error_rate_zscore,
           m.avg_response_time AS response_time,
           CASE WHEN m.avg_response_time IS NULL THEN NULL WHEN s.rt_std IS NULL OR s.rt_std = 0 THEN 0.0
                ELSE abs(m.avg_response_time - s.rt_mean) / s.rt_std END AS response_time_zscore
    FROM m JOIN s USING (transaction_name)
)
SELECT service_name, timezone('UTC', "timestamp") AS "timestamp",
       list_filter([CASE WHEN error_rate_zscore > 2.0 THEN 'error_rate' END,
                    CASE WHEN response_time_zscore > 2.0 THEN 'response_time' END], lambda x: x IS NOT NULL) AS anomaly_type,
       error_rate, error_rate_zscore, response_time, response_time_zscore
FROM z
WHERE error_rate_zscore > 2.0 OR response_time_zscore > 2.0
ORDER BY service_name, "timestamp"

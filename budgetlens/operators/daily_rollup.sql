WITH clean AS (
    SELECT transaction_name AS service_name, CAST(timestamp AS DATE) AS day,
           CASE WHEN CAST(total_count AS VARCHAR) <> 'nan' THEN total_count END AS total_count,
           CASE WHEN CAST(error_count AS VARCHAR) <> 'nan' THEN error_count END AS error_count,
           CASE WHEN CAST(error_rate AS VARCHAR) <> 'nan' THEN error_rate END AS error_rate,
           CASE WHEN CAST(avg_response_time AS VARCHAR) <> 'nan' THEN avg_response_time END AS response_time,
           CASE WHEN CAST(short_target_slo AS VARCHAR) <> 'nan' THEN short_target_slo END AS error_target,
           CASE WHEN CAST(response_slo AS VARCHAR) <> 'nan' THEN response_slo END AS response_target
    FROM transaction_metrics
)
SELECT service_name, day, count(*) AS row_count, sum(total_count) AS total_count, sum(error_count) AS error_count,
       coalesce(sum(error_rate), 0) AS error_rate_sum, count(error_rate) AS error_rate_rows,
       coalesce(sum(response_time), 0) AS response_time_sum, count(response_time) AS response_time_rows,
       max(error_target) AS error_target, max(response_target) AS response_target,
       coalesce(avg(error_rate) / nullif(max(error_target), 0) * 100, 0) AS burn_rate
FROM clean GROUP BY service_name, day

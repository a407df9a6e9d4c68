WITH a AS (SELECT max("timestamp") AS as_of FROM transaction_metrics)
SELECT transaction_name AS service_name,
       timezone('UTC', t."timestamp") AS "timestamp",
       coalesce(CAST(trunc(CASE WHEN CAST(total_count AS VARCHAR) = 'nan' THEN NULL ELSE total_count END) AS BIGINT), 0) AS total_requests,
       coalesce(CAST(trunc(CASE WHEN CAST(error_count AS VARCHAR) = 'nan' THEN NULL ELSE error_count END) AS BIGINT), 0) AS errors,
       coalesce(CASE WHEN CAST(error_rate AS VARCHAR) = 'nan' THEN NULL ELSE error_rate END, 0.0) AS error_rate,
       coalesce(CASE WHEN CAST(avg_response_time AS VARCHAR) = 'nan' THEN NULL ELSE avg_response_time END, 0.0) AS response_time
FROM transaction_metrics t, a
WHERE t."timestamp" >= a.as_of - INTERVAL 7 DAY AND t."timestamp" <= a.as_of
ORDER BY service_name, 2

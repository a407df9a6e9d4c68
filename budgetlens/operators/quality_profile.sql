SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE error_rate IS NULL OR CAST(error_rate AS VARCHAR) = 'nan') AS null_error_rate,
       count(*) FILTER (WHERE avg_response_time IS NULL OR CAST(avg_response_time AS VARCHAR) = 'nan') AS null_response_time,
       count(*) FILTER (WHERE short_target_slo IS NULL OR CAST(short_target_slo AS VARCHAR) = 'nan') AS null_slo_target,
       count(*) FILTER (WHERE total_count = 0) AS zero_request_rows,
       count(*) FILTER (WHERE transaction_name IS NULL OR transaction_name = '') AS empty_service_rows,
       timezone('UTC', min("timestamp")) AS min_time,
       timezone('UTC', max("timestamp")) AS max_time,
       count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS distinct_days,
       count(DISTINCT transaction_name) AS distinct_services
FROM transaction_metrics

SELECT error_codes AS error_code,
       sum(error_count)::BIGINT AS total_errors,
       count(DISTINCT service_name) AS services,
       count(*) AS log_lines
FROM error_logs
WHERE error_codes IS NOT NULL
GROUP BY error_codes
ORDER BY total_errors DESC, error_code
LIMIT 10

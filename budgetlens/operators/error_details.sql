SELECT service_name, timezone('UTC', record_time) AS record_time, error_codes, error_count, error_details
FROM error_logs
WHERE error_codes = '500'
ORDER BY record_time DESC, service_name, error_details NULLS LAST
LIMIT 5

SELECT transaction_name AS service_name, count(*) AS records
FROM transaction_metrics
GROUP BY transaction_name
ORDER BY records DESC, service_name
LIMIT 20

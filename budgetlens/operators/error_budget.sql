WITH a AS (SELECT max("timestamp") AS as_of FROM transaction_metrics),
w AS (
    SELECT t.* FROM transaction_metrics t, a
    WHERE t."timestamp" >= a.as_of - INTERVAL 4 HOUR AND t."timestamp" <= a.as_of
),
g AS (
    SELECT transaction_name AS service_name,
           sum(total_count) AS r, sum(error_count) AS e,
           first(short_target_slo ORDER BY "timestamp", short_target_slo) AS target
    FROM w GROUP BY transaction_name
)
SELECT service_name,
       4 AS time_window_hours,
       CAST(trunc(r) AS BIGINT) AS total_requests,
       CAST(trunc(e) AS BIGINT) AS total_errors,
       target AS error_slo_target_percent,
       target / 100 * r AS error_budget,
       CAST(trunc(e) AS BIGINT) AS errors_consumed,
       target / 100 * r - e AS budget_remaining,
       CASE WHEN target / 100 * r > 0 THEN e / (target / 100 * r) * 100 ELSE 0.0 END AS budget_consumed_percent,
       CASE WHEN target / 100 * r - e > 0 THEN 'healthy' ELSE 'budget_exceeded' END AS status
FROM g
ORDER BY service_name

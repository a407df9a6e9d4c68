WITH a AS (SELECT max("timestamp") AS as_of FROM transaction_metrics),
w AS (
    SELECT t.* FROM transaction_metrics t, a
    WHERE t."timestamp" >= a.as_of - INTERVAL 30 MINUTE AND t."timestamp" <= a.as_of
),
g AS (
    SELECT transaction_name AS service_name,
           sum(total_count) AS r, sum(error_count) AS e,
           first(short_target_slo ORDER BY "timestamp", short_target_slo) AS target
    FROM w GROUP BY transaction_name
),
b AS (
    SELECT *, CASE WHEN r <> 0 THEN e / r * 100 ELSE 0.0 END AS actual FROM g
),
c AS (
    SELECT *, CASE WHEN target > 0 THEN actual / target ELSE 0.0 END AS burn FROM b
)
SELECT service_name,
       30 AS time_window_minutes,
       actual AS actual_error_rate,
       target AS error_slo_target,
       burn AS burn_rate,
       CASE WHEN burn < 1 THEN 'healthy' WHEN burn < 2 THEN 'warning'
            WHEN burn < 10 THEN 'critical' ELSE 'emergency' END AS severity,
       CAST(trunc(r) AS BIGINT) AS total_requests,
       CAST(trunc(e) AS BIGINT) AS total_errors
FROM c
ORDER BY service_name

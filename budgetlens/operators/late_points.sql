WITH v AS (
    SELECT transaction_name,
           (epoch_us(ingestion_time) - epoch_us("timestamp")) / 3600000000.0 AS lag
    FROM transaction_metrics
    WHERE "timestamp" > TIMESTAMPTZ '1970-01-01 00:00:00+00'
),
g AS (
    SELECT transaction_name AS service_name,
           count(*) AS rows,
           count(*) FILTER (WHERE lag > 24.0) AS late_rows,
           max(lag) FILTER (WHERE lag > 24.0) AS max_lag_hours,
           avg(lag) FILTER (WHERE lag > 24.0) AS mean_lag_hours
    FROM v GROUP BY transaction_name
)
SELECT service_name, rows, late_rows, late_rows / rows * 100 AS late_share_percent, max_lag_hours, mean_lag_hours
FROM g
ORDER BY service_name

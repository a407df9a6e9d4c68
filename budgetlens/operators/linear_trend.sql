WITH base AS (
    SELECT transaction_name, "timestamp", ingestion_time,
           error_rate AS error_rate_raw, avg_response_time AS rt_raw,
           CASE WHEN CAST(error_rate AS VARCHAR) = 'nan' THEN NULL ELSE error_rate END AS er, CASE WHEN CAST(avg_response_time AS VARCHAR) = 'nan' THEN NULL ELSE avg_response_time END AS rt
    FROM transaction_metrics
),
pts AS (SELECT transaction_name, count(*) AS points FROM base GROUP BY transaction_name),
e AS (
    SELECT transaction_name, er AS y, row_number() OVER (PARTITION BY transaction_name ORDER BY "timestamp", error_rate_raw, rt_raw, ingestion_time) - 1 AS x
    FROM base WHERE er IS NOT NULL
),
r AS (
    SELECT transaction_name, rt AS y, row_number() OVER (PARTITION BY transaction_name ORDER BY "timestamp", error_rate_raw, rt_raw, ingestion_time) - 1 AS x
    FROM base WHERE rt IS NOT NULL
),
es AS (SELECT transaction_name, CASE WHEN count(*) >= 2 THEN regr_slope(y, x) ELSE 0.0 END AS s FROM e GROUP BY transaction_name),
rs AS (SELECT transaction_name, CASE WHEN count(*) >= 2 THEN regr_slope(y, x) ELSE 0.0 END AS s FROM r GROUP BY transaction_name)
SELECT pts.transaction_name AS service_name, pts.points,
       coalesce(es.s, 0.0) AS error_rate_slope,
       coalesce(rs.s, 0.0) AS response_time_slope
FROM pts LEFT JOIN es USING (transaction_name) LEFT JOIN rs USING (transaction_name)
ORDER BY service_name

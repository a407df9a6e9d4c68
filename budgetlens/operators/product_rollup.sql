WITH m AS (
    SELECT sre_product, transaction_name, eb_health, eb_or_response_breached,
           CASE WHEN CAST(total_count AS VARCHAR) = 'nan' THEN NULL ELSE total_count END AS total_count,
           CASE WHEN CAST(error_count AS VARCHAR) = 'nan' THEN NULL ELSE error_count END AS error_count,
           CASE WHEN CAST(error_rate AS VARCHAR) = 'nan' THEN NULL ELSE error_rate END AS error_rate
    FROM transaction_metrics
),
g AS (
    SELECT sre_product,
           count(DISTINCT transaction_name) AS services,
           count(*) AS hours,
           sum(total_count) AS r,
           sum(error_count) AS e,
           avg(error_rate) AS avg_error_rate,
           count(*) FILTER (WHERE eb_health = 'UNHEALTHY') AS unhealthy_hours,
           count(*) FILTER (WHERE eb_or_response_breached) AS breached_hours
    FROM m GROUP BY sre_product
)
SELECT sre_product, services, hours,
       CAST(trunc(r) AS BIGINT) AS total_requests,
       CAST(trunc(e) AS BIGINT) AS total_errors,
       CASE WHEN r > 0 THEN e / r * 100 ELSE 0.0 END AS error_rate,
       avg_error_rate, unhealthy_hours, breached_hours
FROM g
ORDER BY sre_product

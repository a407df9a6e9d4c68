WITH hourly AS (
    SELECT transaction_name AS service_name, timestamp AS ts, bool_or(eb_or_response_breached) AS breached,
           bool_or(eb_breached) AS error, bool_or(response_breached) AS latency, sum(total_count) AS requests,
           sum(CASE WHEN CAST(error_count AS VARCHAR) = 'nan' THEN 0 ELSE error_count END) AS errors
    FROM transaction_metrics
    WHERE total_count > 0 AND CAST(total_count AS VARCHAR) <> 'nan' AND epoch(timestamp) <> 0
    GROUP BY ALL
), incidents AS (
    SELECT h.service_name, min(ts) AS started, max(ts) + INTERVAL 1 HOUR AS ended, max(ts) = any_value(newest) AS ongoing,
           count(*) AS breached_hours, count(*) FILTER (error) AS error_hours, count(*) FILTER (latency) AS latency_hours,
           CAST(trunc(sum(requests)) AS BIGINT) AS total_requests, CAST(trunc(sum(errors)) AS BIGINT) AS total_errors
    FROM (SELECT a.*, (SELECT max(b.ts) FROM hourly b WHERE b.service_name = a.service_name AND NOT b.breached AND b.ts < a.ts) AS healthy_before,
                 max(a.ts) OVER (PARTITION BY a.service_name) AS newest
          FROM hourly a) h
    WHERE breached GROUP BY h.service_name, healthy_before
), codes AS (
    SELECT i.service_name, i.started, l.error_codes AS code, sum(l.error_count) AS errors
    FROM incidents i JOIN error_logs l ON l.service_name = i.service_name AND l.record_time >= i.started AND l.record_time < i.ended
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY service_name, started ORDER BY errors DESC, code) AS place FROM codes WHERE code IS NOT NULL
)
SELECT i.*, CAST(coalesce((SELECT sum(errors) FROM codes c WHERE c.service_name = i.service_name AND c.started = i.started), 0) AS BIGINT) AS logged_errors,
       r.code AS top_error_code
FROM incidents i LEFT JOIN ranked r ON r.service_name = i.service_name AND r.started = i.started AND r.place = 1

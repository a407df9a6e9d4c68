WITH a AS (SELECT max(record_time) AS as_of FROM error_logs),
g AS (
    SELECT error_codes AS error_code, sum(error_count)::BIGINT AS error_count
    FROM error_logs, a
    WHERE record_time >= a.as_of - INTERVAL 30 MINUTE AND record_time <= a.as_of
    GROUP BY error_codes
)
SELECT error_code, error_count,
       CASE WHEN sum(error_count) OVER () > 0 THEN error_count / sum(error_count) OVER () * 100 ELSE 0.0 END AS share_percent
FROM g
ORDER BY error_code NULLS FIRST

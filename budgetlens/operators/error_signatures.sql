WITH lines AS (
    SELECT *, regexp_replace(split_part(error_details, chr(10), 1), '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS signature
    FROM error_logs
), codes AS (
    SELECT signature, error_codes, sum(error_count) AS errors
    FROM lines WHERE error_codes IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY signature ORDER BY errors DESC, error_codes) AS place FROM codes
)
SELECT l.signature, CAST(sum(l.error_count) AS BIGINT) AS errors, count(*) AS lines,
       count(DISTINCT l.service_name) AS services, any_value(r.error_codes) AS top_error_code,
       min(l.record_time) AS first_seen, max(l.record_time) AS last_seen
FROM lines l LEFT JOIN ranked r ON r.place = 1 AND r.signature IS NOT DISTINCT FROM l.signature
GROUP BY l.signature
ORDER BY errors DESC, l.signature

WITH clean AS (
    SELECT transaction_name AS service_name, timestamp AS ts,
           CASE WHEN isnan(error_count) THEN 0 ELSE error_count END AS errors,
           CASE WHEN isnan(total_count) OR isnan(eb_allocated_percent) THEN 0
                ELSE total_count * eb_allocated_percent / 100 END AS allowed
    FROM transaction_metrics
), t AS (
    SELECT max(ts) AS as_of, date_trunc('month', max(ts)) AS month_start,
           date_trunc('month', max(ts)) + INTERVAL 1 MONTH AS month_end
    FROM clean
), sums AS (
    SELECT service_name,
           sum(errors) FILTER (ts >= month_start) AS errors_so_far,
           sum(allowed) FILTER (ts >= month_start)
             * any_value(epoch(month_end) - epoch(month_start)) / any_value(epoch(as_of) + 3600 - epoch(month_start)) AS month_budget,
           coalesce(sum(errors) FILTER (ts > as_of - INTERVAL 7 DAY), 0) / 7 AS errors_per_day,
           any_value(epoch(month_end) - epoch(as_of) - 3600) / 86400 AS days_to_end
    FROM clean, t GROUP BY service_name
), judged AS (
    SELECT *, CASE WHEN month_budget <= errors_so_far THEN 0
                   WHEN errors_per_day <> 0 THEN (month_budget - errors_so_far) / errors_per_day END AS days_left
    FROM sums WHERE month_budget <> 0
)
SELECT service_name, errors_so_far, month_budget, errors_so_far / month_budget * 100 AS budget_used_percent,
       errors_per_day, days_left,
       CASE WHEN month_budget <= errors_so_far THEN 'exhausted' WHEN days_left < days_to_end THEN 'runs_out' ELSE 'lasts' END AS status
FROM judged

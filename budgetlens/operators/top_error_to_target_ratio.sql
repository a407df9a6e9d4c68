WITH g AS (
    SELECT transaction_name AS service_name,
           avg(CASE WHEN CAST(error_rate AS VARCHAR) = 'nan' THEN NULL ELSE error_rate END) AS e,
           max(CASE WHEN CAST(short_target_slo AS VARCHAR) = 'nan' THEN NULL ELSE short_target_slo END) AS t
    FROM transaction_metrics GROUP BY transaction_name
)
SELECT service_name, CASE WHEN t = 0 THEN NULL ELSE e / t END AS burn_rate
FROM g
ORDER BY burn_rate DESC NULLS LAST, service_name
LIMIT 10

WITH base AS (
    SELECT transaction_name, "timestamp", ingestion_time, total_count, short_target_slo, response_slo,
           error_rate AS error_rate_raw, avg_response_time AS rt_raw,
           CASE WHEN CAST(error_rate AS VARCHAR) = 'nan' THEN NULL ELSE error_rate END AS er, CASE WHEN CAST(avg_response_time AS VARCHAR) = 'nan' THEN NULL ELSE avg_response_time END AS rt
    FROM transaction_metrics
),
e AS (
    SELECT transaction_name, er AS y, row_number() OVER (PARTITION BY transaction_name ORDER BY "timestamp", error_rate_raw, rt_raw, ingestion_time) - 1 AS x
    FROM base WHERE er IS NOT NULL
),
r AS (
    SELECT transaction_name, rt AS y, row_number() OVER (PARTITION BY transaction_name ORDER BY "timestamp", error_rate_raw, rt_raw, ingestion_time) - 1 AS x
    FROM base WHERE rt IS NOT NULL
),
es AS (SELECT transaction_name, CASE WHEN count(*) >= 2 THEN regr_slope(y, x) ELSE 0.0 END AS s FROM e GROUP BY transaction_name),
rs AS (SELECT transaction_name, CASE WHEN count(*) >= 2 THEN regr_slope(y, x) ELSE 0.0 END AS s FROM r GROUP BY transaction_name),
f AS (
    SELECT transaction_name, count(*) AS n, stddev_samp(er) AS sd,
           CASE WHEN CAST(arg_max(error_rate_raw, ("timestamp", error_rate_raw, rt_raw, ingestion_time, total_count, short_target_slo, response_slo)) AS VARCHAR) = 'nan' THEN NULL ELSE arg_max(error_rate_raw, ("timestamp", error_rate_raw, rt_raw, ingestion_time, total_count, short_target_slo, response_slo)) END AS cur_er,
           CASE WHEN CAST(arg_max(rt_raw, ("timestamp", error_rate_raw, rt_raw, ingestion_time, total_count, short_target_slo, response_slo)) AS VARCHAR) = 'nan' THEN NULL ELSE arg_max(rt_raw, ("timestamp", error_rate_raw, rt_raw, ingestion_time, total_count, short_target_slo, response_slo)) END AS cur_rt,
           arg_max(total_count, ("timestamp", error_rate_raw, rt_raw, ingestion_time, total_count, short_target_slo, response_slo)) AS cur_req,
           arg_max(short_target_slo, ("timestamp", error_rate_raw, rt_raw, ingestion_time, total_count, short_target_slo, response_slo)) AS e_t,
           arg_max(response_slo, ("timestamp", error_rate_raw, rt_raw, ingestion_time, total_count, short_target_slo, response_slo)) AS r_t
    FROM base GROUP BY transaction_name
),
j AS (
    SELECT f.transaction_name AS service_name, f.sd, f.cur_er, f.cur_rt, f.cur_req,
           CASE WHEN CAST(f.e_t AS VARCHAR) = 'nan' THEN NULL ELSE f.e_t END AS e_t, CASE WHEN CAST(f.r_t AS VARCHAR) = 'nan' THEN NULL ELSE f.r_t END AS r_t, f.e_t AS e_raw, f.r_t AS r_raw,
           coalesce(es.s, 0.0) AS s_er, coalesce(rs.s, 0.0) AS s_rt
    FROM f LEFT JOIN es USING (transaction_name) LEFT JOIN rs USING (transaction_name)
    WHERE f.n >= 3
),
c AS (
    SELECT *,
           coalesce(s_er > 0.1, false) AS c1, coalesce(s_rt > 0.001, false) AS c2,
           coalesce(cur_er > 0.7 * e_t, false) AS c3, coalesce(cur_rt > 0.7 * r_t, false) AS c4,
           coalesce(sd > 5, false) AS c5, coalesce(cur_er > e_t, false) AS c6, coalesce(cur_rt > r_t, false) AS c7
    FROM j
),
s AS (
    SELECT *,
           (30 * c1::INT + 20 * c2::INT + 25 * c3::INT + 25 * c4::INT + 15 * c5::INT + 40 * c6::INT + 40 * c7::INT)::INT AS risk_score,
           list_filter([
               CASE WHEN c1 THEN 'Error rate trending upward (slope: ' || CASE WHEN s_er IS NULL OR CAST(s_er AS VARCHAR) = 'nan' THEN 'nan' ELSE printf('%.3f', round(s_er, 3)) END || ')' END,
               CASE WHEN c2 THEN 'Response time trending upward (slope: ' || CASE WHEN s_rt IS NULL OR CAST(s_rt AS VARCHAR) = 'nan' THEN 'nan' ELSE printf('%.3f', round(s_rt, 3)) END || ')' END,
               CASE WHEN c3 THEN 'Error rate at ' || CASE WHEN cur_er IS NULL OR CAST(cur_er AS VARCHAR) = 'nan' THEN 'nan' ELSE printf('%.2f', round(cur_er, 2)) END || '% (target: ' || CASE WHEN e_t IS NULL OR CAST(e_t AS VARCHAR) = 'nan' THEN 'nan' ELSE printf('%.2f', round(e_t, 2)) END || '%)' END,
               CASE WHEN c4 THEN 'Response time at ' || CASE WHEN cur_rt IS NULL OR CAST(cur_rt AS VARCHAR) = 'nan' THEN 'nan' ELSE printf('%.3f', round(cur_rt, 3)) END || 's (target: ' || CASE WHEN r_t IS NULL OR CAST(r_t AS VARCHAR) = 'nan' THEN 'nan' ELSE printf('%.3f', round(r_t, 3)) END || 's)' END,
               CASE WHEN c5 THEN 'High error rate volatility (std: ' || CASE WHEN sd IS NULL OR CAST(sd AS VARCHAR) = 'nan' THEN 'nan' ELSE printf('%.2f', round(sd, 2)) END || ')' END,
               CASE WHEN c6 THEN 'Currently violating error rate SLO' END,
               CASE WHEN c7 THEN 'Currently violating response time SLO' END
           ], lambda x: x IS NOT NULL) AS risk_factors
    FROM c
),
out AS (
    SELECT service_name, risk_score,
           CASE WHEN risk_score >= 70 THEN 'critical' WHEN risk_score >= 50 THEN 'high'
                WHEN risk_score >= 30 THEN 'medium' ELSE 'low' END AS risk_level,
           risk_factors,
           cur_er AS current_error_rate, cur_rt AS current_response_time,
           CAST(trunc(cur_req) AS BIGINT) AS current_total_requests,
           e_raw AS error_rate_target, r_raw AS response_time_target,
           s_er AS error_rate_slope, s_rt AS response_time_slope
    FROM s WHERE len(risk_factors) > 0
)
SELECT * FROM out WHERE risk_level IN ('high', 'critical') ORDER BY risk_score DESC, service_name

-- requires: half_hour_fact
-- Ordinary least squares with two regressors, from the normal equations on centred sums.
WITH r AS (
    SELECT CAST(system_buy_price AS DOUBLE) AS y, CAST(outturn_demand AS DOUBLE) AS x1, renewable_perc AS x2
    FROM half_hour_fact
    WHERE system_buy_price IS NOT NULL AND outturn_demand IS NOT NULL AND renewable_perc IS NOT NULL
), s AS (
    SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
           covar_pop(x1, x1) AS s11, covar_pop(x2, x2) AS s22, covar_pop(x1, x2) AS s12,
           covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y, covar_pop(y, y) AS syy
    FROM r
), b AS (
    SELECT *, s11 * s22 - s12 * s12 AS det FROM s
), c AS (
    SELECT *,
           n >= 3 AND syy > 0 AND s11 > 0 AND s22 > 0 AND det > 1e-12 * s11 * s22 AS ok,
           (s1y * s22 - s2y * s12) / nullif(det, 0) AS b1,
           (s2y * s11 - s1y * s12) / nullif(det, 0) AS b2
    FROM b
)
SELECT n,
       CASE WHEN ok THEN my - b1 * m1 - b2 * m2 END AS intercept,
       CASE WHEN ok THEN b1 END AS coef_demand,
       CASE WHEN ok THEN b2 END AS coef_renewables,
       CASE WHEN ok THEN (b1 * s1y + b2 * s2y) / syy END AS r2
FROM c

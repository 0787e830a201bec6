-- requires: half_hour_fact
WITH r AS (
    SELECT date_trunc('month', settlement_date)::DATE AS month,
           CAST(system_buy_price AS DOUBLE) AS y,
           CAST(outturn_demand AS DOUBLE) AS x1,
           renewable_perc AS x2
    FROM half_hour_fact
    WHERE system_buy_price IS NOT NULL
)
SELECT month,
       regr_count(y, x1) AS n_demand,
       CASE WHEN regr_count(y, x1) >= 2 AND regr_sxx(y, x1) > 0 AND regr_syy(y, x1) > 0
            THEN regr_sxy(y, x1) / sqrt(regr_sxx(y, x1) * regr_syy(y, x1)) END AS corr_demand,
       CASE WHEN regr_count(y, x1) >= 2 AND regr_sxx(y, x1) > 0 AND regr_syy(y, x1) > 0
            THEN regr_sxy(y, x1) / regr_sxx(y, x1) END AS slope_demand,
       regr_count(y, x2) AS n_renewables,
       CASE WHEN regr_count(y, x2) >= 2 AND regr_sxx(y, x2) > 0 AND regr_syy(y, x2) > 0
            THEN regr_sxy(y, x2) / sqrt(regr_sxx(y, x2) * regr_syy(y, x2)) END AS corr_renewables,
       CASE WHEN regr_count(y, x2) >= 2 AND regr_sxx(y, x2) > 0 AND regr_syy(y, x2) > 0
            THEN regr_sxy(y, x2) / regr_sxx(y, x2) END AS slope_renewables
FROM r
GROUP BY month

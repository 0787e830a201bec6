-- requires: latest_national_intensity market_price
WITH g AS (
    SELECT settlement_period AS p, count(coalesce(intensity_actual, intensity_forecast)) AS n,
           avg(coalesce(intensity_actual, intensity_forecast)) AS m
    FROM latest_national_intensity GROUP BY 1
), c AS (
    SELECT CAST(hour(start_time) * 2 + minute(start_time) // 30 + 1 AS INTEGER) AS p,
           count(market_price) AS n, avg(market_price) AS m
    FROM market_price GROUP BY 1
), j AS (
    SELECT coalesce(g.p, c.p) AS settlement_period,
           coalesce(g.n, 0) AS n_intensity, g.m AS mean_intensity,
           coalesce(c.n, 0) AS n_price, c.m AS mean_price
    FROM g FULL OUTER JOIN c ON g.p = c.p
)
SELECT settlement_period, n_intensity, mean_intensity,
       CAST(CASE WHEN mean_intensity IS NOT NULL THEN
           1 + (SELECT count(*) FROM j j2 WHERE j2.mean_intensity < j.mean_intensity) END AS INTEGER) AS intensity_rank,
       n_price, mean_price,
       CAST(CASE WHEN mean_price IS NOT NULL THEN
           1 + (SELECT count(*) FROM j j2 WHERE j2.mean_price < j.mean_price) END AS INTEGER) AS price_rank
FROM j
WHERE n_intensity > 0 OR n_price > 0

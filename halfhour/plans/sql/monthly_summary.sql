-- requires: half_hour_fact
WITH r AS (
    SELECT CAST(year(settlement_date) AS INTEGER) AS y, CAST(month(settlement_date) AS INTEGER) AS m,
           coalesce(intensity_actual, intensity_forecast) AS iv, market_price,
           CAST(system_buy_price AS DOUBLE) AS bp, CAST(outturn_demand AS DOUBLE) AS od
    FROM half_hour_fact
)
SELECT 'month' AS level, y AS year, m AS month, count(*) AS periods, avg(iv) AS mean_intensity,
       avg(market_price) AS mean_market_price, avg(bp) AS mean_buy_price, avg(od) AS mean_outturn_demand
FROM r GROUP BY y, m
UNION ALL
SELECT 'year', y, NULL, count(*), avg(iv), avg(market_price), avg(bp), avg(od) FROM r GROUP BY y
UNION ALL
SELECT 'all', NULL, NULL, count(*), avg(iv), avg(market_price), avg(bp), avg(od) FROM r

-- requires: half_hour_fact
SELECT CAST(10 * floor(renewable_perc / 10) AS INTEGER) AS band_from,
       CAST(10 * floor(renewable_perc / 10) + 10 AS INTEGER) AS band_to,
       count(*) AS periods,
       avg(CAST(system_buy_price AS DOUBLE)) AS mean_price,
       avg(CASE WHEN system_buy_price < 0 THEN 1.0 ELSE 0.0 END) AS negative_share,
       avg(CAST(outturn_demand AS DOUBLE)) AS mean_demand
FROM half_hour_fact
WHERE system_buy_price IS NOT NULL AND renewable_perc IS NOT NULL
GROUP BY 1, 2

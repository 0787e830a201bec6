-- requires: latest_imbalance
SELECT date_trunc('month', start_time)::DATE AS month,
       CASE WHEN net_imbalance_volume > 0 THEN 'short' WHEN net_imbalance_volume < 0 THEN 'long' ELSE 'balanced' END
           AS direction,
       count(*) AS periods, avg(CAST(system_buy_price AS DOUBLE)) AS mean_buy_price,
       avg(CAST(system_sell_price AS DOUBLE)) AS mean_sell_price, avg(CAST(net_imbalance_volume AS DOUBLE)) AS mean_volume
FROM latest_imbalance
WHERE net_imbalance_volume IS NOT NULL
GROUP BY 1, 2

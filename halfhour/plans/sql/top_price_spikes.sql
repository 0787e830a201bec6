-- requires: latest_imbalance
SELECT month, CAST(rank AS INTEGER) AS rank, start_time, system_buy_price, net_imbalance_volume
FROM (
    SELECT date_trunc('month', start_time)::DATE AS month, start_time, system_buy_price, net_imbalance_volume,
           row_number() OVER (PARTITION BY date_trunc('month', start_time)
                              ORDER BY system_buy_price DESC, start_time) AS rank
    FROM latest_imbalance
    WHERE system_buy_price IS NOT NULL
)
WHERE rank <= 10

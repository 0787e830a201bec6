-- requires: latest_imbalance
SELECT settlement_date, count(*) AS periods, min(CAST(system_buy_price AS DOUBLE)) AS min_price,
       max(CAST(system_buy_price AS DOUBLE)) AS max_price,
       max(CAST(system_buy_price AS DOUBLE)) - min(CAST(system_buy_price AS DOUBLE)) AS spread
FROM latest_imbalance WHERE system_buy_price IS NOT NULL GROUP BY settlement_date

-- requires: stg_elexon_imbalance
SELECT start_time, end_time, settlement_date, settlement_period, created_datetime, system_buy_price,
       system_sell_price, net_imbalance_volume, ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY start_time
        ORDER BY ingested_at DESC, end_time DESC NULLS LAST, settlement_date DESC NULLS LAST,
                 settlement_period DESC NULLS LAST, created_datetime DESC NULLS LAST,
                 system_buy_price DESC NULLS LAST, system_sell_price DESC NULLS LAST,
                 net_imbalance_volume DESC NULLS LAST
    ) AS rn
    FROM stg_elexon_imbalance
)
WHERE rn = 1

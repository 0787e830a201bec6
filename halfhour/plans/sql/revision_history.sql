-- requires: stg_elexon_imbalance
-- Versions of the imbalance values per half-hour: runs of equal values in landing order.
WITH o AS (
    SELECT *, lag(struct_pack(created_datetime, system_buy_price, system_sell_price, net_imbalance_volume))
              OVER w AS prev,
              row_number() OVER w AS pos
    FROM stg_elexon_imbalance
    WINDOW w AS (PARTITION BY start_time ORDER BY ingested_at, created_datetime NULLS FIRST,
                 system_buy_price NULLS FIRST, system_sell_price NULLS FIRST, net_imbalance_volume NULLS FIRST)
), s AS (
    SELECT *, CASE WHEN pos = 1
                    OR prev.created_datetime IS DISTINCT FROM created_datetime
                    OR prev.system_buy_price IS DISTINCT FROM system_buy_price
                    OR prev.system_sell_price IS DISTINCT FROM system_sell_price
                    OR prev.net_imbalance_volume IS DISTINCT FROM net_imbalance_volume THEN 1 ELSE 0 END AS st
    FROM o
), v AS (
    SELECT *, sum(st) OVER (PARTITION BY start_time ORDER BY ingested_at, created_datetime NULLS FIRST,
                            system_buy_price NULLS FIRST, system_sell_price NULLS FIRST,
                            net_imbalance_volume NULLS FIRST, pos ROWS UNBOUNDED PRECEDING) AS version_no
    FROM s
), g AS (
    SELECT start_time, version_no, min(ingested_at) AS known_from, count(*) AS copies,
           min(created_datetime) AS created_datetime, min(system_buy_price) AS system_buy_price,
           min(system_sell_price) AS system_sell_price, min(net_imbalance_volume) AS net_imbalance_volume
    FROM v GROUP BY start_time, version_no
)
SELECT start_time, CAST(version_no AS INTEGER) AS version_no, known_from,
       lead(known_from) OVER (PARTITION BY start_time ORDER BY version_no) AS known_to,
       copies, created_datetime, system_buy_price, system_sell_price, net_imbalance_volume
FROM g

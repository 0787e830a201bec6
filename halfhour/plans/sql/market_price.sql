-- requires: stg_elexon_market_index
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY start_time, data_provider
            ORDER BY ingested_at DESC, price DESC NULLS LAST, volume DESC NULLS LAST
        ) AS rn
        FROM stg_elexon_market_index
    ) WHERE rn = 1
)
SELECT start_time,
       CASE WHEN sum(volume) <> 0 THEN sum(CAST(price AS DOUBLE) * CAST(volume AS DOUBLE)) / CAST(sum(volume) AS DOUBLE) END AS market_price,
       CAST(sum(volume) AS DOUBLE) AS total_volume,
       CAST(count(*) AS INTEGER) AS providers
FROM latest
GROUP BY start_time

-- System imbalance prices per half-hour per response, on the UTC clock.
WITH src AS (
    SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.data') END AS arr
    FROM elexon_raw
    WHERE endpoint = 'imbalance'
), rec AS (
    SELECT ingested_at, unnest(CAST(arr AS JSON[])) AS e
    FROM src
    WHERE json_type(arr) = 'ARRAY'
), typed AS (
    SELECT ingested_at,
           try_strptime(e ->> 'startTime', ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS start_time,
           try_strptime(e ->> 'createdDateTime', ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS created_datetime,
           TRY_CAST(e ->> 'systemBuyPrice' AS DECIMAL(18, 6)) AS system_buy_price,
           TRY_CAST(e ->> 'systemSellPrice' AS DECIMAL(18, 6)) AS system_sell_price,
           TRY_CAST(e ->> 'netImbalanceVolume' AS DECIMAL(18, 6)) AS net_imbalance_volume
    FROM rec
)
SELECT ingested_at, start_time, start_time + INTERVAL 30 MINUTE AS end_time,
       CAST(start_time AS DATE) AS settlement_date,
       CAST(hour(start_time) * 2 + minute(start_time) // 30 + 1 AS INTEGER) AS settlement_period,
       created_datetime, system_buy_price, system_sell_price, net_imbalance_volume
FROM typed

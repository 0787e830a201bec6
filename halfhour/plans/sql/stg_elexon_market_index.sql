-- Market index price and volume per provider, half-hour and response; zero placeholders kept.
WITH src AS (
    SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.data') END AS arr
    FROM elexon_raw
    WHERE endpoint = 'market-index'
), rec AS (
    SELECT ingested_at, unnest(CAST(arr AS JSON[])) AS e
    FROM src
    WHERE json_type(arr) = 'ARRAY'
), typed AS (
    SELECT ingested_at,
           try_strptime(e ->> 'startTime', ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS start_time,
           e ->> 'dataProvider' AS data_provider,
           TRY_CAST(e ->> 'price' AS DECIMAL(18, 6)) AS price,
           TRY_CAST(e ->> 'volume' AS DECIMAL(18, 6)) AS volume
    FROM rec
)
SELECT ingested_at, start_time, start_time + INTERVAL 30 MINUTE AS end_time,
       CAST(start_time AS DATE) AS settlement_date,
       CAST(hour(start_time) * 2 + minute(start_time) // 30 + 1 AS INTEGER) AS settlement_period,
       data_provider, price, volume
FROM typed

-- Demand forecast publications, one row per forecast half-hour, publication and response.
WITH src AS (
    SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.data') END AS arr
    FROM elexon_raw
    WHERE endpoint = 'demand-forecast'
), rec AS (
    SELECT ingested_at, unnest(CAST(arr AS JSON[])) AS e
    FROM src
    WHERE json_type(arr) = 'ARRAY'
), typed AS (
    SELECT ingested_at,
           try_strptime(e ->> 'startTime', ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS start_time,
           try_strptime(e ->> 'publishTime', ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS publish_time,
           e ->> 'boundary' AS boundary,
           TRY_CAST(e ->> 'demand' AS DECIMAL(18, 6)) AS national_demand_forecast
    FROM rec
)
SELECT ingested_at, start_time, publish_time, start_time - publish_time AS forecast_lead,
       start_time + INTERVAL 30 MINUTE AS end_time,
       CAST(start_time AS DATE) AS settlement_date,
       CAST(hour(start_time) * 2 + minute(start_time) // 30 + 1 AS INTEGER) AS settlement_period,
       boundary, national_demand_forecast
FROM typed

-- Demand and interconnector feed, London date and period moved onto the UTC half-hour timeline.
WITH src AS (
    SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.result.records') END AS arr
    FROM neso_raw
), rec AS (
    SELECT ingested_at, unnest(CAST(arr AS JSON[])) AS e
    FROM src
    WHERE json_type(arr) = 'ARRAY'
), local AS (
    SELECT ingested_at, e,
           TRY_CAST(substr(e ->> 'SETTLEMENT_DATE', 1, 10) AS DATE) AS local_date,
           TRY_CAST(e ->> 'SETTLEMENT_PERIOD' AS INTEGER) AS local_period
    FROM rec
), typed AS (
    SELECT ingested_at, e,
           ((CAST(local_date AS TIMESTAMP) AT TIME ZONE 'Europe/London') AT TIME ZONE 'UTC')
               + (local_period - 1) * INTERVAL 30 MINUTE AS start_time
    FROM local
)
SELECT ingested_at, start_time, start_time + INTERVAL 30 MINUTE AS end_time,
       CAST(start_time AS DATE) AS settlement_date,
       CAST(hour(start_time) * 2 + minute(start_time) // 30 + 1 AS INTEGER) AS settlement_period,
       e ->> 'FORECAST_ACTUAL_INDICATOR' AS forecast_actual_indicator,
       TRY_CAST(e ->> 'ND' AS DECIMAL(18, 6)) AS national_demand,
       TRY_CAST(e ->> 'TSD' AS DECIMAL(18, 6)) AS transmission_system_demand,
       TRY_CAST(e ->> 'ENGLAND_WALES_DEMAND' AS DECIMAL(18, 6)) AS england_wales_demand,
       TRY_CAST(e ->> 'EMBEDDED_WIND_GENERATION' AS DECIMAL(18, 6)) AS embedded_wind_generation,
       TRY_CAST(e ->> 'EMBEDDED_SOLAR_GENERATION' AS DECIMAL(18, 6)) AS embedded_solar_generation,
       TRY_CAST(e ->> 'IFA_FLOW' AS DECIMAL(18, 6)) AS ifa_flow,
       TRY_CAST(e ->> 'IFA2_FLOW' AS DECIMAL(18, 6)) AS ifa2_flow,
       TRY_CAST(e ->> 'ELECLINK_FLOW' AS DECIMAL(18, 6)) AS eleclink_flow,
       TRY_CAST(e ->> 'NSL_FLOW' AS DECIMAL(18, 6)) AS nsl_flow,
       TRY_CAST(e ->> 'VIKING_FLOW' AS DECIMAL(18, 6)) AS viking_flow,
       TRY_CAST(e ->> 'BRITNED_FLOW' AS DECIMAL(18, 6)) AS britned_flow,
       TRY_CAST(e ->> 'NEMO_FLOW' AS DECIMAL(18, 6)) AS nemo_flow,
       TRY_CAST(e ->> 'MOYLE_FLOW' AS DECIMAL(18, 6)) AS moyle_flow,
       TRY_CAST(e ->> 'EAST_WEST_FLOW' AS DECIMAL(18, 6)) AS east_west_flow,
       TRY_CAST(e ->> 'GREENLINK_FLOW' AS DECIMAL(18, 6)) AS greenlink_flow,
       TRY_CAST(e ->> 'SCOTTISH_TRANSFER' AS DECIMAL(18, 6)) AS scottish_transfer
FROM typed

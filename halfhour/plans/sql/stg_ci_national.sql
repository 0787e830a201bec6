-- National carbon intensity, one row per data[] element per response, straight from the raw log.
WITH src AS (
    SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.data') END AS arr
    FROM ci_raw
    WHERE endpoint = 'national'
), rec AS (
    SELECT ingested_at, unnest(CAST(arr AS JSON[])) AS e
    FROM src
    WHERE json_type(arr) = 'ARRAY'
), typed AS (
    SELECT ingested_at,
           try_strptime(e ->> 'from', ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS start_time,
           try_strptime(e ->> 'to', ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS end_time,
           e -> 'intensity' ->> 'index' AS intensity_index,
           TRY_CAST(e -> 'intensity' ->> 'forecast' AS INTEGER) AS intensity_forecast,
           TRY_CAST(e -> 'intensity' ->> 'actual' AS INTEGER) AS intensity_actual
    FROM rec
)
SELECT ingested_at, start_time, end_time,
       CAST(start_time AS DATE) AS settlement_date,
       CAST(hour(start_time) * 2 + minute(start_time) // 30 + 1 AS INTEGER) AS settlement_period,
       intensity_index, intensity_forecast, intensity_actual
FROM typed

-- Regional intensity forecasts: one row per region per data[] element per response.
WITH src AS (
    SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.data') END AS arr
    FROM ci_raw
    WHERE endpoint = 'regional'
), rec AS (
    SELECT ingested_at, unnest(CAST(arr AS JSON[])) AS e
    FROM src
    WHERE json_type(arr) = 'ARRAY'
), reg AS (
    SELECT ingested_at, e ->> 'from' AS f, e ->> 'to' AS t, unnest(CAST(e -> 'regions' AS JSON[])) AS r
    FROM rec
    WHERE json_type(e -> 'regions') = 'ARRAY'
), typed AS (
    SELECT ingested_at,
           try_strptime(f, ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS start_time,
           try_strptime(t, ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS end_time,
           TRY_CAST(r ->> 'regionid' AS INTEGER) AS region_id,
           r ->> 'dnoregion' AS region_name,
           r ->> 'shortname' AS region_shortname,
           r -> 'intensity' ->> 'index' AS intensity_index,
           TRY_CAST(r -> 'intensity' ->> 'forecast' AS INTEGER) AS intensity_forecast
    FROM reg
)
SELECT ingested_at, start_time, end_time,
       CAST(start_time AS DATE) AS settlement_date,
       CAST(hour(start_time) * 2 + minute(start_time) // 30 + 1 AS INTEGER) AS settlement_period,
       region_id, region_name, region_shortname, intensity_index, intensity_forecast
FROM typed

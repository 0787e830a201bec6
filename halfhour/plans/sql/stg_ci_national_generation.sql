-- National generation mix; data holds one object or an array of them.
WITH src AS (
    SELECT ingested_at AT TIME ZONE 'UTC' AS ingested_at,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.data') END AS d
    FROM ci_raw
    WHERE endpoint = 'generation'
), rec AS (
    SELECT ingested_at,
           unnest(CASE json_type(d) WHEN 'ARRAY' THEN CAST(d AS JSON[]) WHEN 'OBJECT' THEN [d] END) AS e
    FROM src
), mix AS (
    SELECT ingested_at, e ->> 'from' AS f, e ->> 'to' AS t,
           unnest(CAST(e -> 'generationmix' AS JSON[])) AS g
    FROM rec
    WHERE json_type(e -> 'generationmix') = 'ARRAY'
), typed AS (
    SELECT ingested_at,
           try_strptime(f, ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS start_time,
           try_strptime(t, ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS end_time,
           g ->> 'fuel' AS fuel,
           TRY_CAST(g ->> 'perc' AS DECIMAL(18, 6)) AS fuel_perc
    FROM mix
)
SELECT ingested_at, start_time, end_time,
       CAST(start_time AS DATE) AS settlement_date,
       CAST(hour(start_time) * 2 + minute(start_time) // 30 + 1 AS INTEGER) AS settlement_period,
       fuel, fuel_perc
FROM typed

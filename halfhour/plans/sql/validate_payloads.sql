-- Every stored response labelled by whether its record array can be read.
WITH r AS (
    SELECT 'carbon_intensity' AS source, id AS raw_id, endpoint, ingested_at, payload, '$.data' AS path FROM ci_raw
    UNION ALL
    SELECT 'elexon', id, endpoint, ingested_at, payload, '$.data' FROM elexon_raw
    UNION ALL
    SELECT 'neso', id, 'demand', ingested_at, payload, '$.result.records' FROM neso_raw
), t AS (
    SELECT *,
           json_valid(payload) AS valid,
           CASE WHEN json_valid(payload) THEN json_type(payload, path) END AS kind,
           CASE WHEN json_valid(payload) AND json_type(payload, path) = 'ARRAY'
                THEN json_array_length(payload, path) END AS n
    FROM r
)
SELECT source, raw_id, endpoint, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
       CASE WHEN NOT valid THEN 'malformed'
            WHEN kind = 'ARRAY' AND n = 0 THEN 'empty'
            WHEN kind = 'ARRAY' THEN 'ok'
            WHEN source = 'carbon_intensity' AND endpoint = 'generation' AND kind = 'OBJECT' THEN 'ok'
            ELSE 'wrong_shape' END AS status,
       CAST(CASE WHEN kind = 'ARRAY' THEN n
                 WHEN source = 'carbon_intensity' AND endpoint = 'generation' AND kind = 'OBJECT' THEN 1 END AS INTEGER)
           AS n_records
FROM t

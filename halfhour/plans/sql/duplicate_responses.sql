WITH r AS (
    SELECT 'carbon_intensity' AS source, endpoint, ingested_at, payload FROM ci_raw
    UNION ALL SELECT 'elexon', endpoint, ingested_at, payload FROM elexon_raw
    UNION ALL SELECT 'neso', 'demand', ingested_at, payload FROM neso_raw
)
SELECT source, endpoint, count(*) AS responses, count(DISTINCT payload) AS distinct_payloads,
       count(*) - count(DISTINCT (ingested_at, payload)) AS double_landed,
       CAST(sum(octet_length(encode(payload))) AS BIGINT) AS bytes
FROM r GROUP BY source, endpoint

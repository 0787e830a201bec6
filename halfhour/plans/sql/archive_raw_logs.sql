WITH r AS (
    SELECT 'carbon_intensity' AS source, endpoint, ingested_at, payload FROM ci_raw
    UNION ALL SELECT 'elexon', endpoint, ingested_at, payload FROM elexon_raw
    UNION ALL SELECT 'neso', 'demand', ingested_at, payload FROM neso_raw
)
SELECT source, endpoint, sha256(payload) AS payload_sha256, octet_length(encode(payload)) AS bytes, count(*) AS responses,
       min(ingested_at AT TIME ZONE 'UTC') AS first_at, max(ingested_at AT TIME ZONE 'UTC') AS last_at
FROM r GROUP BY source, endpoint, payload

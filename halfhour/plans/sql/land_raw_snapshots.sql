-- Every stored response of the three logs, untouched, with its landing date.
SELECT source, endpoint, raw_id, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
       CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, payload
FROM (
    SELECT 'carbon_intensity' AS source, endpoint, id AS raw_id, ingested_at, payload FROM ci_raw
    UNION ALL
    SELECT 'elexon', endpoint, id, ingested_at, payload FROM elexon_raw
    UNION ALL
    SELECT 'neso', 'demand', id, ingested_at, payload FROM neso_raw
)

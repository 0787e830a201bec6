-- Runs of three or more consecutive byte-identical responses per endpoint.
WITH r AS (
    SELECT 'carbon_intensity' AS source, endpoint, id, ingested_at AT TIME ZONE 'UTC' AS ingested_at, md5(payload) AS h FROM ci_raw
    UNION ALL SELECT 'elexon', endpoint, id, ingested_at AT TIME ZONE 'UTC', md5(payload) FROM elexon_raw
    UNION ALL SELECT 'neso', 'demand', id, ingested_at AT TIME ZONE 'UTC', md5(payload) FROM neso_raw
), s AS (
    SELECT *, CASE WHEN lag(h) OVER w IS DISTINCT FROM h THEN 1 ELSE 0 END AS st
    FROM r WINDOW w AS (PARTITION BY source, endpoint ORDER BY ingested_at, id)
), n AS (
    SELECT *, sum(st) OVER (PARTITION BY source, endpoint ORDER BY ingested_at, id ROWS UNBOUNDED PRECEDING) AS run
    FROM s
)
SELECT source, endpoint, min(ingested_at) AS first_at, max(ingested_at) AS last_at, count(*) AS responses
FROM n GROUP BY source, endpoint, run
HAVING count(*) >= 3

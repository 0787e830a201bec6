WITH r AS (
    SELECT 'carbon_intensity' AS source, endpoint, ingested_at AT TIME ZONE 'UTC' AS t, 90 AS most FROM ci_raw
    UNION SELECT 'elexon', endpoint, ingested_at AT TIME ZONE 'UTC', 90 FROM elexon_raw
    UNION SELECT 'neso', 'demand', ingested_at AT TIME ZONE 'UTC', 36 * 60 FROM neso_raw
), n AS (
    SELECT *, lead(t) OVER (PARTITION BY source, endpoint ORDER BY t) AS resumed_at, max(t) OVER () AS now FROM r
)
SELECT source, endpoint, t AS silent_from, resumed_at,
       date_diff('microsecond', t, coalesce(resumed_at, now)) / 3600000000.0 AS silent_hours
FROM n WHERE coalesce(resumed_at, now) - t > most * INTERVAL 1 MINUTE

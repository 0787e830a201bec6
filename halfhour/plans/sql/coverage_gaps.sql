-- requires: latest_national_intensity
-- Runs of consecutive half-hours from 2024-01-01 to the newest input half-hour with no forecast.
WITH bounds AS (
    SELECT max(start_time) AS last_start FROM latest_national_intensity
), grid AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', last_start, INTERVAL 30 MINUTE)) AS t
    FROM bounds
    WHERE last_start >= TIMESTAMP '2024-01-01 00:00:00'
), missing AS (
    SELECT g.t FROM grid g
    LEFT JOIN latest_national_intensity n ON n.start_time = g.t AND n.intensity_forecast IS NOT NULL
    WHERE n.start_time IS NULL
), islands AS (
    SELECT t, epoch(t) / 1800 - row_number() OVER (ORDER BY t) AS grp FROM missing
)
SELECT min(t) AS gap_start, max(t) + INTERVAL 30 MINUTE AS gap_end, CAST(count(*) AS INTEGER) AS periods
FROM islands
GROUP BY grp

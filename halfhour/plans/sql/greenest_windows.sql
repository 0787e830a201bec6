-- requires: latest_national_intensity
-- Blocks of six consecutive half-hours (start to start + 150 minutes), all present with a value.
WITH v AS (
    SELECT start_time, settlement_date, coalesce(intensity_actual, intensity_forecast) AS iv
    FROM latest_national_intensity
    WHERE coalesce(intensity_actual, intensity_forecast) IS NOT NULL
), blocks AS (
    SELECT settlement_date, start_time AS window_start,
           count(*) OVER w AS k, avg(iv) OVER w AS mean_intensity, max(iv) OVER w AS max_intensity
    FROM v
    WINDOW w AS (ORDER BY start_time RANGE BETWEEN CURRENT ROW AND INTERVAL 150 MINUTE FOLLOWING)
)
SELECT settlement_date, window_start, mean_intensity, CAST(max_intensity AS INTEGER) AS max_intensity
FROM (
    SELECT *, row_number() OVER (PARTITION BY settlement_date ORDER BY mean_intensity, window_start) AS rn
    FROM blocks
    WHERE k = 6
)
WHERE rn = 1

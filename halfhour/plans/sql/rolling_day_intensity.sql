-- requires: latest_national_intensity
-- Trailing 24 hours by time, not by row count: the frame is every start_time in (t - 24h, t].
SELECT start_time,
       CAST(count(coalesce(intensity_actual, intensity_forecast)) OVER w AS INTEGER) AS n,
       avg(coalesce(intensity_actual, intensity_forecast)) OVER w AS mean_24h
FROM latest_national_intensity
WINDOW w AS (ORDER BY start_time RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)

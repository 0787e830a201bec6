-- requires: stg_ci_national
WITH f AS (
    SELECT start_time,
           arg_min(intensity_forecast, (ingested_at, -intensity_forecast)) AS first_value,
           arg_max(intensity_forecast, (ingested_at, intensity_forecast)) AS last_value
    FROM stg_ci_national WHERE intensity_forecast IS NOT NULL GROUP BY start_time
)
SELECT date_trunc('month', start_time)::DATE AS month, count(*) AS n,
       count(*) FILTER (WHERE last_value <> first_value) AS changed,
       avg(abs(last_value - first_value)) AS mean_abs_drift,
       CAST(max(abs(last_value - first_value)) AS INTEGER) AS max_abs_drift
FROM f GROUP BY 1

-- requires: stg_neso
WITH f AS (
    SELECT * FROM (
        SELECT start_time, embedded_wind_generation AS w, embedded_solar_generation AS s,
               row_number() OVER (PARTITION BY start_time ORDER BY ingested_at DESC,
                                  embedded_wind_generation DESC NULLS LAST, embedded_solar_generation DESC NULLS LAST) AS rn
        FROM stg_neso WHERE forecast_actual_indicator = 'F'
    ) WHERE rn = 1
), a AS (
    SELECT * FROM (
        SELECT start_time, embedded_wind_generation AS w, embedded_solar_generation AS s,
               row_number() OVER (PARTITION BY start_time ORDER BY ingested_at DESC,
                                  embedded_wind_generation DESC NULLS LAST, embedded_solar_generation DESC NULLS LAST) AS rn
        FROM stg_neso WHERE forecast_actual_indicator IS NULL OR forecast_actual_indicator = 'A'
    ) WHERE rn = 1
), p AS (
    SELECT date_trunc('month', f.start_time)::DATE AS month,
           CAST(f.w AS DOUBLE) - CAST(a.w AS DOUBLE) AS ew, CAST(f.s AS DOUBLE) - CAST(a.s AS DOUBLE) AS es
    FROM f JOIN a USING (start_time)
)
SELECT month, count(ew) AS n_wind, avg(ew) AS wind_bias, avg(abs(ew)) AS wind_mae,
       count(es) AS n_solar, avg(es) AS solar_bias, avg(abs(es)) AS solar_mae
FROM p GROUP BY month

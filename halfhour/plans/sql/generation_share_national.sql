-- requires: stg_ci_national_generation
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY start_time, fuel ORDER BY ingested_at DESC, fuel_perc DESC NULLS LAST
        ) AS rn
        FROM stg_ci_national_generation
    ) WHERE rn = 1
)
SELECT start_time,
       CAST(coalesce(sum(CASE WHEN fuel IN ('wind', 'solar', 'hydro') THEN fuel_perc ELSE 0 END), 0) AS DOUBLE) AS renewable_perc,
       CAST(sum(fuel_perc) AS DOUBLE) AS total_perc,
       CAST(count(*) AS INTEGER) AS fuel_count
FROM latest
GROUP BY start_time

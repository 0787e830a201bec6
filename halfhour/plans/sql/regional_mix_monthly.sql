-- requires: stg_ci_regional_generation
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY start_time, region_id, fuel ORDER BY ingested_at DESC, fuel_perc DESC NULLS LAST
        ) AS rn
        FROM stg_ci_regional_generation
    ) WHERE rn = 1
)
SELECT region_id, fuel, date_trunc('month', start_time)::DATE AS month, count(*) AS periods,
       avg(CAST(fuel_perc AS DOUBLE)) AS mean_perc
FROM latest
GROUP BY 1, 2, 3

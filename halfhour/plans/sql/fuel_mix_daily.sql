-- requires: stg_ci_national_generation
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY start_time, fuel ORDER BY ingested_at DESC, fuel_perc DESC NULLS LAST
        ) AS rn
        FROM stg_ci_national_generation
    ) WHERE rn = 1
)
SELECT CAST(start_time AS DATE) AS settlement_date, fuel, count(fuel_perc) AS periods,
       avg(CAST(fuel_perc AS DOUBLE)) AS mean_perc
FROM latest GROUP BY 1, 2

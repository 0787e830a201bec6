-- requires: stg_ci_national
-- Newest whole row per start_time; ties on ingested_at go to the greatest remaining columns, NULL lowest.
SELECT start_time, end_time, settlement_date, settlement_period, intensity_index, intensity_forecast,
       intensity_actual, ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY start_time
        ORDER BY ingested_at DESC, end_time DESC NULLS LAST, settlement_date DESC NULLS LAST,
                 settlement_period DESC NULLS LAST, intensity_index DESC NULLS LAST,
                 intensity_forecast DESC NULLS LAST, intensity_actual DESC NULLS LAST
    ) AS rn
    FROM stg_ci_national
)
WHERE rn = 1

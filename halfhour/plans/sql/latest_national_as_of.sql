-- requires: stg_ci_national
-- National intensity per half-hour as known at 2025-06-01 00:00 UTC.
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
    WHERE ingested_at <= TIMESTAMP '2025-06-01 00:00:00'
)
WHERE rn = 1

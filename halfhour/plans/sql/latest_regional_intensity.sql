-- requires: stg_ci_regional
SELECT start_time, end_time, settlement_date, settlement_period, region_id, region_name, region_shortname,
       intensity_index, intensity_forecast, ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY start_time, region_id
        ORDER BY ingested_at DESC, end_time DESC NULLS LAST, settlement_date DESC NULLS LAST,
                 settlement_period DESC NULLS LAST, region_name DESC NULLS LAST,
                 region_shortname DESC NULLS LAST, intensity_index DESC NULLS LAST,
                 intensity_forecast DESC NULLS LAST
    ) AS rn
    FROM stg_ci_regional
)
WHERE rn = 1

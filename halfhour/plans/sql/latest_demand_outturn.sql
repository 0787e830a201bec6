-- requires: stg_elexon_demand_outturn
SELECT start_time, end_time, settlement_date, settlement_period, publish_time, national_demand,
       transmission_system_demand, ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY start_time
        ORDER BY ingested_at DESC, end_time DESC NULLS LAST, settlement_date DESC NULLS LAST,
                 settlement_period DESC NULLS LAST, publish_time DESC NULLS LAST,
                 national_demand DESC NULLS LAST, transmission_system_demand DESC NULLS LAST
    ) AS rn
    FROM stg_elexon_demand_outturn
)
WHERE rn = 1

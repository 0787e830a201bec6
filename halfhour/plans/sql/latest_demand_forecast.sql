-- requires: stg_elexon_demand_forecast
SELECT start_time, end_time, settlement_date, settlement_period, publish_time, forecast_lead, boundary,
       national_demand_forecast, ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY start_time, publish_time
        ORDER BY ingested_at DESC, end_time DESC NULLS LAST, settlement_date DESC NULLS LAST,
                 settlement_period DESC NULLS LAST, forecast_lead DESC NULLS LAST,
                 boundary DESC NULLS LAST, national_demand_forecast DESC NULLS LAST
    ) AS rn
    FROM stg_elexon_demand_forecast
)
WHERE rn = 1

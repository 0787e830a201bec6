-- requires: stg_neso
-- Settled rows ('A' or no flag) win over forecast rows; a chosen forecast row has its demands and flows blanked.
WITH ranked AS (
    SELECT *,
           (forecast_actual_indicator IS NULL OR forecast_actual_indicator = 'A') AS settled,
           row_number() OVER (
               PARTITION BY start_time
               ORDER BY (forecast_actual_indicator IS NULL OR forecast_actual_indicator = 'A') DESC,
                        ingested_at DESC, end_time DESC NULLS LAST, settlement_date DESC NULLS LAST,
                        settlement_period DESC NULLS LAST, forecast_actual_indicator DESC NULLS LAST,
                        national_demand DESC NULLS LAST, transmission_system_demand DESC NULLS LAST,
                        england_wales_demand DESC NULLS LAST, embedded_wind_generation DESC NULLS LAST,
                        embedded_solar_generation DESC NULLS LAST, ifa_flow DESC NULLS LAST,
                        ifa2_flow DESC NULLS LAST, eleclink_flow DESC NULLS LAST, nsl_flow DESC NULLS LAST,
                        viking_flow DESC NULLS LAST, britned_flow DESC NULLS LAST, nemo_flow DESC NULLS LAST,
                        moyle_flow DESC NULLS LAST, east_west_flow DESC NULLS LAST,
                        greenlink_flow DESC NULLS LAST, scottish_transfer DESC NULLS LAST
           ) AS rn
    FROM stg_neso
)
SELECT start_time, end_time, settlement_date, settlement_period, forecast_actual_indicator,
       CASE WHEN settled THEN national_demand END AS national_demand,
       CASE WHEN settled THEN transmission_system_demand END AS transmission_system_demand,
       CASE WHEN settled THEN england_wales_demand END AS england_wales_demand,
       embedded_wind_generation, embedded_solar_generation,
       CASE WHEN settled THEN ifa_flow END AS ifa_flow,
       CASE WHEN settled THEN ifa2_flow END AS ifa2_flow,
       CASE WHEN settled THEN eleclink_flow END AS eleclink_flow,
       CASE WHEN settled THEN nsl_flow END AS nsl_flow,
       CASE WHEN settled THEN viking_flow END AS viking_flow,
       CASE WHEN settled THEN britned_flow END AS britned_flow,
       CASE WHEN settled THEN nemo_flow END AS nemo_flow,
       CASE WHEN settled THEN moyle_flow END AS moyle_flow,
       CASE WHEN settled THEN east_west_flow END AS east_west_flow,
       CASE WHEN settled THEN greenlink_flow END AS greenlink_flow,
       CASE WHEN settled THEN scottish_transfer END AS scottish_transfer,
       ingested_at
FROM ranked
WHERE rn = 1

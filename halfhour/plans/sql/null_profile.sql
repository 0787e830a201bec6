-- requires: stg_ci_national stg_ci_national_generation stg_ci_regional stg_ci_regional_generation stg_elexon_imbalance stg_elexon_market_index stg_elexon_demand_forecast stg_elexon_demand_outturn stg_neso
-- NULL count of every column of every staging model.
SELECT 'stg_ci_national' AS model, 'ingested_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ingested_at IS NULL) AS nulls FROM stg_ci_national
UNION ALL
SELECT 'stg_ci_national' AS model, 'start_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE start_time IS NULL) AS nulls FROM stg_ci_national
UNION ALL
SELECT 'stg_ci_national' AS model, 'end_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE end_time IS NULL) AS nulls FROM stg_ci_national
UNION ALL
SELECT 'stg_ci_national' AS model, 'settlement_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_date IS NULL) AS nulls FROM stg_ci_national
UNION ALL
SELECT 'stg_ci_national' AS model, 'settlement_period' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_period IS NULL) AS nulls FROM stg_ci_national
UNION ALL
SELECT 'stg_ci_national' AS model, 'intensity_index' AS column_name, count(*) AS rows, count(*) FILTER (WHERE intensity_index IS NULL) AS nulls FROM stg_ci_national
UNION ALL
SELECT 'stg_ci_national' AS model, 'intensity_forecast' AS column_name, count(*) AS rows, count(*) FILTER (WHERE intensity_forecast IS NULL) AS nulls FROM stg_ci_national
UNION ALL
SELECT 'stg_ci_national' AS model, 'intensity_actual' AS column_name, count(*) AS rows, count(*) FILTER (WHERE intensity_actual IS NULL) AS nulls FROM stg_ci_national
UNION ALL
SELECT 'stg_ci_national_generation' AS model, 'ingested_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ingested_at IS NULL) AS nulls FROM stg_ci_national_generation
UNION ALL
SELECT 'stg_ci_national_generation' AS model, 'start_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE start_time IS NULL) AS nulls FROM stg_ci_national_generation
UNION ALL
SELECT 'stg_ci_national_generation' AS model, 'end_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE end_time IS NULL) AS nulls FROM stg_ci_national_generation
UNION ALL
SELECT 'stg_ci_national_generation' AS model, 'settlement_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_date IS NULL) AS nulls FROM stg_ci_national_generation
UNION ALL
SELECT 'stg_ci_national_generation' AS model, 'settlement_period' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_period IS NULL) AS nulls FROM stg_ci_national_generation
UNION ALL
SELECT 'stg_ci_national_generation' AS model, 'fuel' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fuel IS NULL) AS nulls FROM stg_ci_national_generation
UNION ALL
SELECT 'stg_ci_national_generation' AS model, 'fuel_perc' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fuel_perc IS NULL) AS nulls FROM stg_ci_national_generation
UNION ALL
SELECT 'stg_ci_regional' AS model, 'ingested_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ingested_at IS NULL) AS nulls FROM stg_ci_regional
UNION ALL
SELECT 'stg_ci_regional' AS model, 'start_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE start_time IS NULL) AS nulls FROM stg_ci_regional
UNION ALL
SELECT 'stg_ci_regional' AS model, 'end_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE end_time IS NULL) AS nulls FROM stg_ci_regional
UNION ALL
SELECT 'stg_ci_regional' AS model, 'settlement_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_date IS NULL) AS nulls FROM stg_ci_regional
UNION ALL
SELECT 'stg_ci_regional' AS model, 'settlement_period' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_period IS NULL) AS nulls FROM stg_ci_regional
UNION ALL
SELECT 'stg_ci_regional' AS model, 'region_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE region_id IS NULL) AS nulls FROM stg_ci_regional
UNION ALL
SELECT 'stg_ci_regional' AS model, 'region_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE region_name IS NULL) AS nulls FROM stg_ci_regional
UNION ALL
SELECT 'stg_ci_regional' AS model, 'region_shortname' AS column_name, count(*) AS rows, count(*) FILTER (WHERE region_shortname IS NULL) AS nulls FROM stg_ci_regional
UNION ALL
SELECT 'stg_ci_regional' AS model, 'intensity_index' AS column_name, count(*) AS rows, count(*) FILTER (WHERE intensity_index IS NULL) AS nulls FROM stg_ci_regional
UNION ALL
SELECT 'stg_ci_regional' AS model, 'intensity_forecast' AS column_name, count(*) AS rows, count(*) FILTER (WHERE intensity_forecast IS NULL) AS nulls FROM stg_ci_regional
UNION ALL
SELECT 'stg_ci_regional_generation' AS model, 'ingested_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ingested_at IS NULL) AS nulls FROM stg_ci_regional_generation
UNION ALL
SELECT 'stg_ci_regional_generation' AS model, 'start_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE start_time IS NULL) AS nulls FROM stg_ci_regional_generation
UNION ALL
SELECT 'stg_ci_regional_generation' AS model, 'end_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE end_time IS NULL) AS nulls FROM stg_ci_regional_generation
UNION ALL
SELECT 'stg_ci_regional_generation' AS model, 'settlement_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_date IS NULL) AS nulls FROM stg_ci_regional_generation
UNION ALL
SELECT 'stg_ci_regional_generation' AS model, 'settlement_period' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_period IS NULL) AS nulls FROM stg_ci_regional_generation
UNION ALL
SELECT 'stg_ci_regional_generation' AS model, 'region_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE region_id IS NULL) AS nulls FROM stg_ci_regional_generation
UNION ALL
SELECT 'stg_ci_regional_generation' AS model, 'fuel' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fuel IS NULL) AS nulls FROM stg_ci_regional_generation
UNION ALL
SELECT 'stg_ci_regional_generation' AS model, 'fuel_perc' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fuel_perc IS NULL) AS nulls FROM stg_ci_regional_generation
UNION ALL
SELECT 'stg_elexon_imbalance' AS model, 'ingested_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ingested_at IS NULL) AS nulls FROM stg_elexon_imbalance
UNION ALL
SELECT 'stg_elexon_imbalance' AS model, 'start_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE start_time IS NULL) AS nulls FROM stg_elexon_imbalance
UNION ALL
SELECT 'stg_elexon_imbalance' AS model, 'end_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE end_time IS NULL) AS nulls FROM stg_elexon_imbalance
UNION ALL
SELECT 'stg_elexon_imbalance' AS model, 'settlement_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_date IS NULL) AS nulls FROM stg_elexon_imbalance
UNION ALL
SELECT 'stg_elexon_imbalance' AS model, 'settlement_period' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_period IS NULL) AS nulls FROM stg_elexon_imbalance
UNION ALL
SELECT 'stg_elexon_imbalance' AS model, 'created_datetime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE created_datetime IS NULL) AS nulls FROM stg_elexon_imbalance
UNION ALL
SELECT 'stg_elexon_imbalance' AS model, 'system_buy_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE system_buy_price IS NULL) AS nulls FROM stg_elexon_imbalance
UNION ALL
SELECT 'stg_elexon_imbalance' AS model, 'system_sell_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE system_sell_price IS NULL) AS nulls FROM stg_elexon_imbalance
UNION ALL
SELECT 'stg_elexon_imbalance' AS model, 'net_imbalance_volume' AS column_name, count(*) AS rows, count(*) FILTER (WHERE net_imbalance_volume IS NULL) AS nulls FROM stg_elexon_imbalance
UNION ALL
SELECT 'stg_elexon_market_index' AS model, 'ingested_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ingested_at IS NULL) AS nulls FROM stg_elexon_market_index
UNION ALL
SELECT 'stg_elexon_market_index' AS model, 'start_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE start_time IS NULL) AS nulls FROM stg_elexon_market_index
UNION ALL
SELECT 'stg_elexon_market_index' AS model, 'end_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE end_time IS NULL) AS nulls FROM stg_elexon_market_index
UNION ALL
SELECT 'stg_elexon_market_index' AS model, 'settlement_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_date IS NULL) AS nulls FROM stg_elexon_market_index
UNION ALL
SELECT 'stg_elexon_market_index' AS model, 'settlement_period' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_period IS NULL) AS nulls FROM stg_elexon_market_index
UNION ALL
SELECT 'stg_elexon_market_index' AS model, 'data_provider' AS column_name, count(*) AS rows, count(*) FILTER (WHERE data_provider IS NULL) AS nulls FROM stg_elexon_market_index
UNION ALL
SELECT 'stg_elexon_market_index' AS model, 'price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE price IS NULL) AS nulls FROM stg_elexon_market_index
UNION ALL
SELECT 'stg_elexon_market_index' AS model, 'volume' AS column_name, count(*) AS rows, count(*) FILTER (WHERE volume IS NULL) AS nulls FROM stg_elexon_market_index
UNION ALL
SELECT 'stg_elexon_demand_forecast' AS model, 'ingested_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ingested_at IS NULL) AS nulls FROM stg_elexon_demand_forecast
UNION ALL
SELECT 'stg_elexon_demand_forecast' AS model, 'start_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE start_time IS NULL) AS nulls FROM stg_elexon_demand_forecast
UNION ALL
SELECT 'stg_elexon_demand_forecast' AS model, 'publish_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE publish_time IS NULL) AS nulls FROM stg_elexon_demand_forecast
UNION ALL
SELECT 'stg_elexon_demand_forecast' AS model, 'forecast_lead' AS column_name, count(*) AS rows, count(*) FILTER (WHERE forecast_lead IS NULL) AS nulls FROM stg_elexon_demand_forecast
UNION ALL
SELECT 'stg_elexon_demand_forecast' AS model, 'end_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE end_time IS NULL) AS nulls FROM stg_elexon_demand_forecast
UNION ALL
SELECT 'stg_elexon_demand_forecast' AS model, 'settlement_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_date IS NULL) AS nulls FROM stg_elexon_demand_forecast
UNION ALL
SELECT 'stg_elexon_demand_forecast' AS model, 'settlement_period' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_period IS NULL) AS nulls FROM stg_elexon_demand_forecast
UNION ALL
SELECT 'stg_elexon_demand_forecast' AS model, 'boundary' AS column_name, count(*) AS rows, count(*) FILTER (WHERE boundary IS NULL) AS nulls FROM stg_elexon_demand_forecast
UNION ALL
SELECT 'stg_elexon_demand_forecast' AS model, 'national_demand_forecast' AS column_name, count(*) AS rows, count(*) FILTER (WHERE national_demand_forecast IS NULL) AS nulls FROM stg_elexon_demand_forecast
UNION ALL
SELECT 'stg_elexon_demand_outturn' AS model, 'ingested_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ingested_at IS NULL) AS nulls FROM stg_elexon_demand_outturn
UNION ALL
SELECT 'stg_elexon_demand_outturn' AS model, 'start_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE start_time IS NULL) AS nulls FROM stg_elexon_demand_outturn
UNION ALL
SELECT 'stg_elexon_demand_outturn' AS model, 'publish_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE publish_time IS NULL) AS nulls FROM stg_elexon_demand_outturn
UNION ALL
SELECT 'stg_elexon_demand_outturn' AS model, 'end_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE end_time IS NULL) AS nulls FROM stg_elexon_demand_outturn
UNION ALL
SELECT 'stg_elexon_demand_outturn' AS model, 'settlement_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_date IS NULL) AS nulls FROM stg_elexon_demand_outturn
UNION ALL
SELECT 'stg_elexon_demand_outturn' AS model, 'settlement_period' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_period IS NULL) AS nulls FROM stg_elexon_demand_outturn
UNION ALL
SELECT 'stg_elexon_demand_outturn' AS model, 'national_demand' AS column_name, count(*) AS rows, count(*) FILTER (WHERE national_demand IS NULL) AS nulls FROM stg_elexon_demand_outturn
UNION ALL
SELECT 'stg_elexon_demand_outturn' AS model, 'transmission_system_demand' AS column_name, count(*) AS rows, count(*) FILTER (WHERE transmission_system_demand IS NULL) AS nulls FROM stg_elexon_demand_outturn
UNION ALL
SELECT 'stg_neso' AS model, 'ingested_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ingested_at IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'start_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE start_time IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'end_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE end_time IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'settlement_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_date IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'settlement_period' AS column_name, count(*) AS rows, count(*) FILTER (WHERE settlement_period IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'forecast_actual_indicator' AS column_name, count(*) AS rows, count(*) FILTER (WHERE forecast_actual_indicator IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'national_demand' AS column_name, count(*) AS rows, count(*) FILTER (WHERE national_demand IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'transmission_system_demand' AS column_name, count(*) AS rows, count(*) FILTER (WHERE transmission_system_demand IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'england_wales_demand' AS column_name, count(*) AS rows, count(*) FILTER (WHERE england_wales_demand IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'embedded_wind_generation' AS column_name, count(*) AS rows, count(*) FILTER (WHERE embedded_wind_generation IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'embedded_solar_generation' AS column_name, count(*) AS rows, count(*) FILTER (WHERE embedded_solar_generation IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'ifa_flow' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ifa_flow IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'ifa2_flow' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ifa2_flow IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'eleclink_flow' AS column_name, count(*) AS rows, count(*) FILTER (WHERE eleclink_flow IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'nsl_flow' AS column_name, count(*) AS rows, count(*) FILTER (WHERE nsl_flow IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'viking_flow' AS column_name, count(*) AS rows, count(*) FILTER (WHERE viking_flow IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'britned_flow' AS column_name, count(*) AS rows, count(*) FILTER (WHERE britned_flow IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'nemo_flow' AS column_name, count(*) AS rows, count(*) FILTER (WHERE nemo_flow IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'moyle_flow' AS column_name, count(*) AS rows, count(*) FILTER (WHERE moyle_flow IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'east_west_flow' AS column_name, count(*) AS rows, count(*) FILTER (WHERE east_west_flow IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'greenlink_flow' AS column_name, count(*) AS rows, count(*) FILTER (WHERE greenlink_flow IS NULL) AS nulls FROM stg_neso
UNION ALL
SELECT 'stg_neso' AS model, 'scottish_transfer' AS column_name, count(*) AS rows, count(*) FILTER (WHERE scottish_transfer IS NULL) AS nulls FROM stg_neso

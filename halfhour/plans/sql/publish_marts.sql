-- requires: latest_national_intensity latest_regional_intensity latest_imbalance latest_demand_outturn latest_demand_forecast settled_demand market_price generation_share_national generation_share_regional half_hour_fact greenest_cheapest carbon_forecast_accuracy demand_forecast_accuracy imbalance_drivers import_share
-- Rows stored per mart.
SELECT 'latest_national_intensity' AS model, count(*) AS row_count FROM latest_national_intensity
UNION ALL
SELECT 'latest_regional_intensity' AS model, count(*) AS row_count FROM latest_regional_intensity
UNION ALL
SELECT 'latest_imbalance' AS model, count(*) AS row_count FROM latest_imbalance
UNION ALL
SELECT 'latest_demand_outturn' AS model, count(*) AS row_count FROM latest_demand_outturn
UNION ALL
SELECT 'latest_demand_forecast' AS model, count(*) AS row_count FROM latest_demand_forecast
UNION ALL
SELECT 'settled_demand' AS model, count(*) AS row_count FROM settled_demand
UNION ALL
SELECT 'market_price' AS model, count(*) AS row_count FROM market_price
UNION ALL
SELECT 'generation_share_national' AS model, count(*) AS row_count FROM generation_share_national
UNION ALL
SELECT 'generation_share_regional' AS model, count(*) AS row_count FROM generation_share_regional
UNION ALL
SELECT 'half_hour_fact' AS model, count(*) AS row_count FROM half_hour_fact
UNION ALL
SELECT 'greenest_cheapest' AS model, count(*) AS row_count FROM greenest_cheapest
UNION ALL
SELECT 'carbon_forecast_accuracy' AS model, count(*) AS row_count FROM carbon_forecast_accuracy
UNION ALL
SELECT 'demand_forecast_accuracy' AS model, count(*) AS row_count FROM demand_forecast_accuracy
UNION ALL
SELECT 'imbalance_drivers' AS model, count(*) AS row_count FROM imbalance_drivers
UNION ALL
SELECT 'import_share' AS model, count(*) AS row_count FROM import_share

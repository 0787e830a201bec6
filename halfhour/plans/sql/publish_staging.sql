-- requires: stg_ci_national stg_ci_national_generation stg_ci_regional stg_ci_regional_generation stg_elexon_imbalance stg_elexon_market_index stg_elexon_demand_forecast stg_elexon_demand_outturn stg_neso settlement_spine
-- Rows stored per staging table and the spine.
SELECT 'stg_ci_national' AS model, count(*) AS row_count FROM stg_ci_national
UNION ALL
SELECT 'stg_ci_national_generation' AS model, count(*) AS row_count FROM stg_ci_national_generation
UNION ALL
SELECT 'stg_ci_regional' AS model, count(*) AS row_count FROM stg_ci_regional
UNION ALL
SELECT 'stg_ci_regional_generation' AS model, count(*) AS row_count FROM stg_ci_regional_generation
UNION ALL
SELECT 'stg_elexon_imbalance' AS model, count(*) AS row_count FROM stg_elexon_imbalance
UNION ALL
SELECT 'stg_elexon_market_index' AS model, count(*) AS row_count FROM stg_elexon_market_index
UNION ALL
SELECT 'stg_elexon_demand_forecast' AS model, count(*) AS row_count FROM stg_elexon_demand_forecast
UNION ALL
SELECT 'stg_elexon_demand_outturn' AS model, count(*) AS row_count FROM stg_elexon_demand_outturn
UNION ALL
SELECT 'stg_neso' AS model, count(*) AS row_count FROM stg_neso
UNION ALL
SELECT 'dim_settlement_period', count(*) FROM settlement_spine

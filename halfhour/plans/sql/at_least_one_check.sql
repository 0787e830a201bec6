-- requires: stg_ci_national stg_ci_national_generation stg_ci_regional stg_ci_regional_generation stg_elexon_imbalance stg_elexon_market_index stg_elexon_demand_forecast stg_elexon_demand_outturn stg_neso
-- Rows with a non-NULL ingested_at per staging model; an empty model is an error.
SELECT 'stg_ci_national' AS model, count(ingested_at) AS non_null, CASE WHEN count(ingested_at) > 0 THEN 'pass' ELSE 'error' END AS status FROM stg_ci_national
UNION ALL
SELECT 'stg_ci_national_generation' AS model, count(ingested_at) AS non_null, CASE WHEN count(ingested_at) > 0 THEN 'pass' ELSE 'error' END AS status FROM stg_ci_national_generation
UNION ALL
SELECT 'stg_ci_regional' AS model, count(ingested_at) AS non_null, CASE WHEN count(ingested_at) > 0 THEN 'pass' ELSE 'error' END AS status FROM stg_ci_regional
UNION ALL
SELECT 'stg_ci_regional_generation' AS model, count(ingested_at) AS non_null, CASE WHEN count(ingested_at) > 0 THEN 'pass' ELSE 'error' END AS status FROM stg_ci_regional_generation
UNION ALL
SELECT 'stg_elexon_imbalance' AS model, count(ingested_at) AS non_null, CASE WHEN count(ingested_at) > 0 THEN 'pass' ELSE 'error' END AS status FROM stg_elexon_imbalance
UNION ALL
SELECT 'stg_elexon_market_index' AS model, count(ingested_at) AS non_null, CASE WHEN count(ingested_at) > 0 THEN 'pass' ELSE 'error' END AS status FROM stg_elexon_market_index
UNION ALL
SELECT 'stg_elexon_demand_forecast' AS model, count(ingested_at) AS non_null, CASE WHEN count(ingested_at) > 0 THEN 'pass' ELSE 'error' END AS status FROM stg_elexon_demand_forecast
UNION ALL
SELECT 'stg_elexon_demand_outturn' AS model, count(ingested_at) AS non_null, CASE WHEN count(ingested_at) > 0 THEN 'pass' ELSE 'error' END AS status FROM stg_elexon_demand_outturn
UNION ALL
SELECT 'stg_neso' AS model, count(ingested_at) AS non_null, CASE WHEN count(ingested_at) > 0 THEN 'pass' ELSE 'error' END AS status FROM stg_neso

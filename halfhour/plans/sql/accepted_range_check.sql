-- requires: stg_ci_national stg_ci_national_generation stg_ci_regional stg_ci_regional_generation stg_elexon_imbalance stg_elexon_market_index stg_elexon_demand_forecast stg_elexon_demand_outturn stg_neso
-- Rows outside each declared inclusive range; NULL passes.
SELECT model, column_name, lo, hi, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM (
SELECT 'stg_ci_national' AS model, 'settlement_period' AS column_name, CAST(1 AS DOUBLE) AS lo, CAST(48 AS DOUBLE) AS hi,
       count(*) FILTER (WHERE settlement_period < 1 OR settlement_period > 48) AS failures FROM stg_ci_national
UNION ALL
SELECT 'stg_ci_national' AS model, 'intensity_forecast' AS column_name, CAST(0 AS DOUBLE) AS lo, CAST(937 AS DOUBLE) AS hi,
       count(*) FILTER (WHERE intensity_forecast < 0 OR intensity_forecast > 937) AS failures FROM stg_ci_national
UNION ALL
SELECT 'stg_ci_national' AS model, 'intensity_actual' AS column_name, CAST(0 AS DOUBLE) AS lo, CAST(937 AS DOUBLE) AS hi,
       count(*) FILTER (WHERE intensity_actual < 0 OR intensity_actual > 937) AS failures FROM stg_ci_national
UNION ALL
SELECT 'stg_ci_national_generation' AS model, 'settlement_period' AS column_name, CAST(1 AS DOUBLE) AS lo, CAST(48 AS DOUBLE) AS hi,
       count(*) FILTER (WHERE settlement_period < 1 OR settlement_period > 48) AS failures FROM stg_ci_national_generation
UNION ALL
SELECT 'stg_ci_national_generation' AS model, 'fuel_perc' AS column_name, CAST(0 AS DOUBLE) AS lo, CAST(100 AS DOUBLE) AS hi,
       count(*) FILTER (WHERE fuel_perc < 0 OR fuel_perc > 100) AS failures FROM stg_ci_national_generation
UNION ALL
SELECT 'stg_ci_regional' AS model, 'settlement_period' AS column_name, CAST(1 AS DOUBLE) AS lo, CAST(48 AS DOUBLE) AS hi,
       count(*) FILTER (WHERE settlement_period < 1 OR settlement_period > 48) AS failures FROM stg_ci_regional
UNION ALL
SELECT 'stg_ci_regional' AS model, 'intensity_forecast' AS column_name, CAST(0 AS DOUBLE) AS lo, CAST(937 AS DOUBLE) AS hi,
       count(*) FILTER (WHERE intensity_forecast < 0 OR intensity_forecast > 937) AS failures FROM stg_ci_regional
UNION ALL
SELECT 'stg_ci_regional_generation' AS model, 'settlement_period' AS column_name, CAST(1 AS DOUBLE) AS lo, CAST(48 AS DOUBLE) AS hi,
       count(*) FILTER (WHERE settlement_period < 1 OR settlement_period > 48) AS failures FROM stg_ci_regional_generation
UNION ALL
SELECT 'stg_ci_regional_generation' AS model, 'fuel_perc' AS column_name, CAST(0 AS DOUBLE) AS lo, CAST(100 AS DOUBLE) AS hi,
       count(*) FILTER (WHERE fuel_perc < 0 OR fuel_perc > 100) AS failures FROM stg_ci_regional_generation
UNION ALL
SELECT 'stg_elexon_imbalance' AS model, 'settlement_period' AS column_name, CAST(1 AS DOUBLE) AS lo, CAST(48 AS DOUBLE) AS hi,
       count(*) FILTER (WHERE settlement_period < 1 OR settlement_period > 48) AS failures FROM stg_elexon_imbalance
UNION ALL
SELECT 'stg_elexon_market_index' AS model, 'settlement_period' AS column_name, CAST(1 AS DOUBLE) AS lo, CAST(48 AS DOUBLE) AS hi,
       count(*) FILTER (WHERE settlement_period < 1 OR settlement_period > 48) AS failures FROM stg_elexon_market_index
UNION ALL
SELECT 'stg_elexon_demand_forecast' AS model, 'settlement_period' AS column_name, CAST(1 AS DOUBLE) AS lo, CAST(48 AS DOUBLE) AS hi,
       count(*) FILTER (WHERE settlement_period < 1 OR settlement_period > 48) AS failures FROM stg_elexon_demand_forecast
UNION ALL
SELECT 'stg_elexon_demand_outturn' AS model, 'settlement_period' AS column_name, CAST(1 AS DOUBLE) AS lo, CAST(48 AS DOUBLE) AS hi,
       count(*) FILTER (WHERE settlement_period < 1 OR settlement_period > 48) AS failures FROM stg_elexon_demand_outturn
UNION ALL
SELECT 'stg_neso' AS model, 'settlement_period' AS column_name, CAST(1 AS DOUBLE) AS lo, CAST(48 AS DOUBLE) AS hi,
       count(*) FILTER (WHERE settlement_period < 1 OR settlement_period > 48) AS failures FROM stg_neso
)

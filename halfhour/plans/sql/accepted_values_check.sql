-- requires: stg_ci_regional stg_ci_national stg_elexon_market_index stg_neso settlement_spine
-- Distinct values outside each declared list; exact text comparison, NULL passes.
SELECT model, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM (
SELECT 'stg_ci_national' AS model, 'intensity_index' AS column_name, count(DISTINCT intensity_index) FILTER (WHERE intensity_index NOT IN ('very low', 'low', 'moderate', 'high', 'very high')) AS failures FROM stg_ci_national
UNION ALL
SELECT 'stg_ci_regional' AS model, 'intensity_index' AS column_name, count(DISTINCT intensity_index) FILTER (WHERE intensity_index NOT IN ('very low', 'low', 'moderate', 'high', 'very high')) AS failures FROM stg_ci_regional
UNION ALL
SELECT 'stg_elexon_market_index' AS model, 'data_provider' AS column_name, count(DISTINCT data_provider) FILTER (WHERE data_provider NOT IN ('N2EXMIDP', 'APXMIDP')) AS failures FROM stg_elexon_market_index
UNION ALL
SELECT 'stg_neso' AS model, 'forecast_actual_indicator' AS column_name, count(DISTINCT forecast_actual_indicator) FILTER (WHERE forecast_actual_indicator NOT IN ('A', 'F')) AS failures FROM stg_neso
UNION ALL
SELECT 'dim_settlement_period', 'settlement_period', count(DISTINCT settlement_period) FILTER (WHERE settlement_period NOT BETWEEN 1 AND 48) FROM settlement_spine
)

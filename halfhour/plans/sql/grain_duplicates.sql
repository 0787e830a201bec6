-- requires: stg_ci_national stg_ci_national_generation stg_ci_regional stg_ci_regional_generation stg_elexon_imbalance stg_elexon_market_index stg_elexon_demand_forecast stg_elexon_demand_outturn stg_neso
-- Grain values held by more than one row, per staging model.
SELECT 'stg_ci_national' AS model, count(*) FILTER (WHERE n > 1) AS groups, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_in_groups,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'pass' ELSE 'error' END AS status
FROM (SELECT count(*) AS n FROM stg_ci_national GROUP BY ingested_at, start_time)
UNION ALL
SELECT 'stg_ci_national_generation' AS model, count(*) FILTER (WHERE n > 1) AS groups, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_in_groups,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'pass' ELSE 'error' END AS status
FROM (SELECT count(*) AS n FROM stg_ci_national_generation GROUP BY ingested_at, start_time, fuel)
UNION ALL
SELECT 'stg_ci_regional' AS model, count(*) FILTER (WHERE n > 1) AS groups, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_in_groups,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'pass' ELSE 'error' END AS status
FROM (SELECT count(*) AS n FROM stg_ci_regional GROUP BY ingested_at, start_time, region_id)
UNION ALL
SELECT 'stg_ci_regional_generation' AS model, count(*) FILTER (WHERE n > 1) AS groups, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_in_groups,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'pass' ELSE 'error' END AS status
FROM (SELECT count(*) AS n FROM stg_ci_regional_generation GROUP BY ingested_at, start_time, region_id, fuel)
UNION ALL
SELECT 'stg_elexon_imbalance' AS model, count(*) FILTER (WHERE n > 1) AS groups, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_in_groups,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'pass' ELSE 'error' END AS status
FROM (SELECT count(*) AS n FROM stg_elexon_imbalance GROUP BY ingested_at, start_time)
UNION ALL
SELECT 'stg_elexon_market_index' AS model, count(*) FILTER (WHERE n > 1) AS groups, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_in_groups,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'pass' ELSE 'error' END AS status
FROM (SELECT count(*) AS n FROM stg_elexon_market_index GROUP BY ingested_at, start_time, data_provider)
UNION ALL
SELECT 'stg_elexon_demand_forecast' AS model, count(*) FILTER (WHERE n > 1) AS groups, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_in_groups,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'pass' ELSE 'error' END AS status
FROM (SELECT count(*) AS n FROM stg_elexon_demand_forecast GROUP BY ingested_at, start_time, publish_time)
UNION ALL
SELECT 'stg_elexon_demand_outturn' AS model, count(*) FILTER (WHERE n > 1) AS groups, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_in_groups,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'pass' ELSE 'error' END AS status
FROM (SELECT count(*) AS n FROM stg_elexon_demand_outturn GROUP BY ingested_at, start_time)
UNION ALL
SELECT 'stg_neso' AS model, count(*) FILTER (WHERE n > 1) AS groups, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_in_groups,
       CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'pass' ELSE 'error' END AS status
FROM (SELECT count(*) AS n FROM stg_neso GROUP BY ingested_at, start_time)

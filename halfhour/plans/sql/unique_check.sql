-- requires: settlement_spine latest_national_intensity latest_imbalance latest_demand_outturn settled_demand market_price half_hour_fact
-- Values held by more than one row, per column that must be unique.
WITH v AS (
    SELECT 'ci_raw' AS model, 'id' AS column_name, CAST(id AS VARCHAR) AS value FROM ci_raw
    UNION ALL
    SELECT 'elexon_raw' AS model, 'id' AS column_name, CAST(id AS VARCHAR) AS value FROM elexon_raw
    UNION ALL
    SELECT 'neso_raw' AS model, 'id' AS column_name, CAST(id AS VARCHAR) AS value FROM neso_raw
    UNION ALL
    SELECT 'dim_settlement_period' AS model, 'start_time' AS column_name, CAST(start_time AS VARCHAR) AS value FROM settlement_spine
    UNION ALL
    SELECT 'dim_settlement_period' AS model, 'end_time' AS column_name, CAST(end_time AS VARCHAR) AS value FROM settlement_spine
    UNION ALL
    SELECT 'latest_national_intensity' AS model, 'start_time' AS column_name, CAST(start_time AS VARCHAR) AS value FROM latest_national_intensity
    UNION ALL
    SELECT 'latest_imbalance' AS model, 'start_time' AS column_name, CAST(start_time AS VARCHAR) AS value FROM latest_imbalance
    UNION ALL
    SELECT 'latest_demand_outturn' AS model, 'start_time' AS column_name, CAST(start_time AS VARCHAR) AS value FROM latest_demand_outturn
    UNION ALL
    SELECT 'settled_demand' AS model, 'start_time' AS column_name, CAST(start_time AS VARCHAR) AS value FROM settled_demand
    UNION ALL
    SELECT 'market_price' AS model, 'start_time' AS column_name, CAST(start_time AS VARCHAR) AS value FROM market_price
    UNION ALL
    SELECT 'half_hour_fact' AS model, 'start_time' AS column_name, CAST(start_time AS VARCHAR) AS value FROM half_hour_fact
), g AS (SELECT model, column_name, value, count(*) AS n FROM v GROUP BY ALL)
SELECT model, column_name, CAST(sum(n) AS BIGINT) AS rows, count(value) AS distinct_values,
       count(*) FILTER (WHERE value IS NOT NULL AND n > 1) AS failures,
       CASE WHEN count(*) FILTER (WHERE value IS NOT NULL AND n > 1) = 0 THEN 'pass' ELSE 'error' END AS status
FROM g GROUP BY model, column_name

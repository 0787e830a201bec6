-- requires: stg_ci_national stg_ci_national_generation stg_ci_regional stg_elexon_imbalance stg_elexon_market_index stg_elexon_demand_forecast stg_elexon_demand_outturn stg_neso
WITH c AS (
    SELECT DISTINCT source, endpoint, d FROM (
        SELECT 'carbon_intensity' AS source, 'national' AS endpoint, settlement_date AS d FROM stg_ci_national
        UNION ALL SELECT 'carbon_intensity', 'generation', settlement_date FROM stg_ci_national_generation
        UNION ALL SELECT 'carbon_intensity', 'regional', settlement_date FROM stg_ci_regional
        UNION ALL SELECT 'elexon', 'imbalance', settlement_date FROM stg_elexon_imbalance
        UNION ALL SELECT 'elexon', 'market-index', settlement_date FROM stg_elexon_market_index
        UNION ALL SELECT 'elexon', 'demand-forecast', settlement_date FROM stg_elexon_demand_forecast
        UNION ALL SELECT 'elexon', 'demand-outturn', settlement_date FROM stg_elexon_demand_outturn
        UNION ALL SELECT 'neso', 'demand', settlement_date FROM stg_neso
    ) WHERE d >= DATE '2024-01-01'
), grid AS (
    SELECT source, endpoint, CAST(unnest(generate_series(DATE '2024-01-01', max(d), INTERVAL 1 DAY)) AS DATE) AS d
    FROM c GROUP BY source, endpoint
), miss AS (
    SELECT g.source, g.endpoint, g.d FROM grid g LEFT JOIN c USING (source, endpoint, d) WHERE c.d IS NULL
), isl AS (
    SELECT *, d - CAST(row_number() OVER (PARTITION BY source, endpoint ORDER BY d) AS INTEGER) AS grp FROM miss
)
SELECT source, endpoint, min(d) AS first_date, max(d) AS last_date, CAST(count(*) AS INTEGER) AS days
FROM isl GROUP BY source, endpoint, grp

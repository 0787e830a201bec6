-- requires: stg_ci_national stg_ci_national_generation stg_ci_regional stg_elexon_imbalance stg_elexon_market_index stg_elexon_demand_forecast stg_elexon_demand_outturn stg_neso
WITH r AS (
    SELECT 'carbon_intensity' AS source, endpoint, ingested_at FROM ci_raw
    UNION ALL SELECT 'elexon', endpoint, ingested_at FROM elexon_raw
    UNION ALL SELECT 'neso', 'demand', ingested_at FROM neso_raw
), s AS (
    SELECT 'carbon_intensity' AS source, 'national' AS endpoint, start_time FROM stg_ci_national
    UNION ALL SELECT 'carbon_intensity', 'generation', start_time FROM stg_ci_national_generation
    UNION ALL SELECT 'carbon_intensity', 'regional', start_time FROM stg_ci_regional
    UNION ALL SELECT 'elexon', 'imbalance', start_time FROM stg_elexon_imbalance
    UNION ALL SELECT 'elexon', 'market-index', start_time FROM stg_elexon_market_index
    UNION ALL SELECT 'elexon', 'demand-forecast', start_time FROM stg_elexon_demand_forecast
    UNION ALL SELECT 'elexon', 'demand-outturn', start_time FROM stg_elexon_demand_outturn
    UNION ALL SELECT 'neso', 'demand', start_time FROM stg_neso
), a AS (
    SELECT source, endpoint, count(*) AS responses, max(ingested_at) AT TIME ZONE 'UTC' AS last_ingested_at
    FROM r GROUP BY 1, 2
), b AS (
    SELECT source, endpoint, min(start_time) AS oldest_start, max(start_time) AS newest_start FROM s GROUP BY 1, 2
)
SELECT a.source, a.endpoint, a.responses, a.last_ingested_at, b.oldest_start, b.newest_start
FROM a LEFT JOIN b USING (source, endpoint)

-- requires: stg_ci_national stg_ci_national_generation stg_ci_regional stg_elexon_imbalance stg_elexon_market_index stg_elexon_demand_forecast stg_elexon_demand_outturn stg_neso
-- Half-hours of every requested span that are held, by listing all of them.
WITH s AS (
    SELECT 'carbon_intensity' AS source, 'national' AS endpoint, start_time AS t FROM stg_ci_national
    UNION SELECT 'carbon_intensity', 'generation', start_time FROM stg_ci_national_generation
    UNION SELECT 'carbon_intensity', 'regional', start_time FROM stg_ci_regional
    UNION SELECT 'elexon', 'imbalance', start_time FROM stg_elexon_imbalance
    UNION SELECT 'elexon', 'market-index', start_time FROM stg_elexon_market_index
    UNION SELECT 'elexon', 'demand-forecast', start_time FROM stg_elexon_demand_forecast
    UNION SELECT 'elexon', 'demand-outturn', start_time FROM stg_elexon_demand_outturn
    UNION SELECT 'neso', 'demand', start_time FROM stg_neso
), c AS (SELECT DISTINCT source, endpoint FROM endpoint_catalogue), r AS (
    SELECT b.span_id, c.source, c.endpoint,
           CASE WHEN c.source = 'carbon_intensity' THEN CAST(b.first_date AS TIMESTAMP)
                ELSE timezone('UTC', timezone('Europe/London', CAST(b.first_date AS TIMESTAMP))) END AS lo,
           CASE WHEN c.source = 'carbon_intensity' THEN CAST(b.last_date + 1 AS TIMESTAMP)
                ELSE timezone('UTC', timezone('Europe/London', CAST(b.last_date + 1 AS TIMESTAMP))) END AS hi
    FROM backfill_spans b JOIN c ON c.source = b.source AND (b.endpoint IS NULL OR b.endpoint = c.endpoint)
    WHERE b.first_date <= b.last_date
), h AS (
    SELECT span_id, source, endpoint, unnest(range(lo, hi, INTERVAL 30 MINUTE)) AS t FROM r
)
SELECT h.span_id, h.source, h.endpoint, count(*) AS expected, count(s.t) AS held, count(*) - count(s.t) AS missing,
       min(h.t) FILTER (WHERE s.t IS NULL) AS first_missing
FROM h LEFT JOIN s ON s.source = h.source AND s.endpoint = h.endpoint AND s.t = h.t
GROUP BY h.span_id, h.source, h.endpoint

-- requires: stg_ci_national stg_ci_national_generation stg_ci_regional stg_elexon_imbalance stg_elexon_market_index stg_elexon_demand_forecast stg_elexon_demand_outturn stg_neso
-- Every half-hour of the requested spans that isn't held, listed one by one and put together again.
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
), c1 AS (
    SELECT DISTINCT ON (source, endpoint) * FROM endpoint_catalogue
), m AS (
    SELECT DISTINCT h.source, h.endpoint, h.t, CAST(timezone('Europe/London', timezone('UTC', h.t)) AS DATE) AS d
    FROM h LEFT JOIN s ON s.source = h.source AND s.endpoint = h.endpoint AND s.t = h.t WHERE s.t IS NULL
), runs AS (
    SELECT source, endpoint, min(t) AS a, max(t) + INTERVAL 30 MINUTE AS b
    FROM (SELECT *, t - row_number() OVER (PARTITION BY source, endpoint ORDER BY t) * INTERVAL 30 MINUTE AS g FROM m)
    GROUP BY source, endpoint, g
), instants AS (
    SELECT source, endpoint, unnest(range(a, b, chunk_days * INTERVAL 24 HOUR)) AS from_ts, b, chunk_days
    FROM runs JOIN c1 USING (source, endpoint) WHERE request_kind IN ('instants', 'publish_instants')
), days AS (
    SELECT DISTINCT source, endpoint, d, request_kind, chunk_days, years FROM m JOIN c1 USING (source, endpoint)
), dated AS (
    SELECT *, row_number() OVER (PARTITION BY source, endpoint, g ORDER BY d) - 1 AS place
    FROM (SELECT *, d - CAST(row_number() OVER (PARTITION BY source, endpoint ORDER BY d) AS INTEGER) AS g FROM days WHERE request_kind = 'dates')
), q AS (
    SELECT source, endpoint, from_ts, least(from_ts + chunk_days * INTERVAL 24 HOUR, b) AS to_ts,
           CAST(NULL AS DATE) AS from_date, CAST(NULL AS DATE) AS to_date, CAST(NULL AS INTEGER) AS year FROM instants
    UNION ALL SELECT source, endpoint, NULL, NULL, d, d, NULL FROM days WHERE request_kind = 'date'
    UNION ALL SELECT source, endpoint, NULL, NULL, min(d), max(d), NULL FROM dated GROUP BY source, endpoint, g, place // chunk_days
    UNION ALL SELECT DISTINCT source, endpoint, NULL, NULL, NULL, NULL, CAST(year(d) AS INTEGER) FROM days
              WHERE request_kind = 'year' AND list_contains(years, year(d))
)
SELECT source, endpoint,
       CAST(row_number() OVER (PARTITION BY source, endpoint ORDER BY from_ts, from_date, year) AS INTEGER) AS request_no,
       from_ts, to_ts, from_date, to_date, year
FROM q

-- requires: stg_ci_national stg_elexon_imbalance stg_elexon_demand_outturn
-- Every run is paired with all rows landed by then.
WITH m AS (
    SELECT 'intensity_actual' AS measure, ingested_at, start_time, CAST(intensity_actual AS DECIMAL(18, 6)) AS value FROM stg_ci_national
    UNION SELECT 'system_buy_price', ingested_at, start_time, system_buy_price FROM stg_elexon_imbalance
    UNION SELECT 'national_demand', ingested_at, start_time, national_demand FROM stg_elexon_demand_outturn
), r AS (
    SELECT run_id, measure, as_of AT TIME ZONE 'UTC' AS as_of
    FROM refresh_runs CROSS JOIN (VALUES ('intensity_actual'), ('system_buy_price'), ('national_demand')) AS v(measure)
), k AS (
    SELECT r.run_id, r.measure, m.start_time, m.value,
           row_number() OVER (PARTITION BY r.run_id, r.measure ORDER BY m.start_time DESC, m.ingested_at DESC, m.value DESC) AS rn
    FROM r JOIN m ON m.measure = r.measure AND m.ingested_at <= r.as_of
    WHERE m.start_time IS NOT NULL AND m.value IS NOT NULL
)
SELECT r.run_id, r.measure, r.as_of, k.start_time, k.value,
       date_diff('microsecond', k.start_time + INTERVAL 30 MINUTE, r.as_of) / 60000000.0 AS age_min
FROM r LEFT JOIN k ON k.run_id = r.run_id AND k.measure = r.measure AND k.rn = 1

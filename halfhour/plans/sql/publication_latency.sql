-- requires: stg_ci_national stg_elexon_imbalance stg_elexon_demand_outturn
WITH d AS (
    SELECT 'stg_ci_national' AS model, 'intensity_actual' AS measure,
           epoch(min(ingested_at) - min(end_time)) / 60.0 AS delay
    FROM stg_ci_national WHERE intensity_actual IS NOT NULL GROUP BY start_time
    UNION ALL
    SELECT 'stg_elexon_imbalance', 'system_buy_price', epoch(min(ingested_at) - min(end_time)) / 60.0
    FROM stg_elexon_imbalance WHERE system_buy_price IS NOT NULL GROUP BY start_time
    UNION ALL
    SELECT 'stg_elexon_demand_outturn', 'national_demand', epoch(min(ingested_at) - min(end_time)) / 60.0
    FROM stg_elexon_demand_outturn WHERE national_demand IS NOT NULL GROUP BY start_time
), m AS (SELECT * FROM (VALUES ('stg_ci_national', 'intensity_actual'), ('stg_elexon_imbalance', 'system_buy_price'),
                                ('stg_elexon_demand_outturn', 'national_demand')) AS t(model, measure))
SELECT m.model, m.measure, count(d.delay) AS n, quantile_cont(d.delay, 0.5) AS p50_min,
       quantile_cont(d.delay, 0.9) AS p90_min, max(d.delay) AS max_min
FROM m LEFT JOIN d USING (model, measure)
GROUP BY m.model, m.measure

-- requires: latest_demand_forecast latest_demand_outturn
WITH pairs AS (
    SELECT 2 * hour(f.start_time) + minute(f.start_time) // 30 + 1 AS settlement_period,
           epoch(f.start_time - f.publish_time) / 60.0 AS lead,
           CAST(f.national_demand_forecast AS DOUBLE) - CAST(o.national_demand AS DOUBLE) AS e,
           CAST(o.national_demand AS DOUBLE) AS a
    FROM latest_demand_forecast f JOIN latest_demand_outturn o USING (start_time)
), edges(lead_from_min, lead_to_min) AS (VALUES (0, 60), (60, 240), (240, 720), (720, 1440), (1440, NULL))
SELECT CAST(settlement_period AS INTEGER) AS settlement_period, lead_from_min, lead_to_min,
       count(*) AS n, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       avg(CASE WHEN a <> 0 THEN abs(e) / abs(a) END) AS mape
FROM pairs JOIN edges ON lead >= lead_from_min AND (lead_to_min IS NULL OR lead < lead_to_min)
WHERE e IS NOT NULL
GROUP BY ALL

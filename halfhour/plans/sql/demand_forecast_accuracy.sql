-- requires: latest_demand_forecast latest_demand_outturn
WITH pairs AS (
    SELECT epoch(f.start_time - f.publish_time) / 60.0 AS lead,
           CAST(f.national_demand_forecast AS DOUBLE) - CAST(o.national_demand AS DOUBLE) AS e,
           CAST(o.national_demand AS DOUBLE) AS a
    FROM latest_demand_forecast f
    JOIN latest_demand_outturn o USING (start_time)
    WHERE o.national_demand IS NOT NULL
), bucketed AS (
    SELECT CASE WHEN lead >= 1440 THEN 1440 WHEN lead >= 720 THEN 720 WHEN lead >= 240 THEN 240
                WHEN lead >= 60 THEN 60 WHEN lead >= 0 THEN 0 END AS lead_from_min,
           CASE WHEN lead >= 1440 THEN NULL WHEN lead >= 720 THEN 1440 WHEN lead >= 240 THEN 720
                WHEN lead >= 60 THEN 240 WHEN lead >= 0 THEN 60 END AS lead_to_min,
           e, a
    FROM pairs
    WHERE lead >= 0 AND e IS NOT NULL
)
SELECT CAST(lead_from_min AS INTEGER) AS lead_from_min, CAST(lead_to_min AS INTEGER) AS lead_to_min,
       count(*) AS n, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       avg(CASE WHEN a <> 0 THEN abs(e) / abs(a) END) AS mape
FROM bucketed
GROUP BY lead_from_min, lead_to_min

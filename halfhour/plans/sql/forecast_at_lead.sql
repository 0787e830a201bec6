-- requires: latest_demand_forecast
SELECT start_time, CAST(lead_min AS INTEGER) AS lead_min, publish_time, national_demand_forecast
FROM (
    SELECT f.start_time, l.lead_min, f.publish_time, f.national_demand_forecast,
           row_number() OVER (PARTITION BY f.start_time, l.lead_min ORDER BY f.publish_time DESC) AS rn
    FROM latest_demand_forecast f
    JOIN (VALUES (30), (120), (720), (1440)) AS l(lead_min)
      ON f.publish_time <= f.start_time - l.lead_min * INTERVAL 1 MINUTE
)
WHERE rn = 1

-- requires: latest_demand_forecast latest_demand_outturn
-- Half-hours that both feeds have passed by three days.
SELECT start_time, f.publish_time, f.forecast_lead, f.national_demand_forecast, o.national_demand,
       f.national_demand_forecast - o.national_demand AS error
FROM latest_demand_forecast f
JOIN latest_demand_outturn o USING (start_time)
WHERE o.national_demand IS NOT NULL
  AND start_time <= (SELECT max(start_time) FROM latest_demand_forecast) - INTERVAL 3 DAY
  AND start_time <= (SELECT max(start_time) FROM latest_demand_outturn) - INTERVAL 3 DAY

-- requires: latest_demand_outturn settled_demand
SELECT date_trunc('month', o.start_time)::DATE AS month, count(*) AS n,
       avg(CAST(o.national_demand - s.national_demand AS DOUBLE)) AS mean_diff,
       avg(abs(CAST(o.national_demand - s.national_demand AS DOUBLE))) AS mean_abs_diff,
       max(abs(CAST(o.national_demand - s.national_demand AS DOUBLE))) AS max_abs_diff
FROM latest_demand_outturn o
JOIN settled_demand s USING (start_time)
WHERE o.national_demand IS NOT NULL AND s.national_demand IS NOT NULL
  AND (s.forecast_actual_indicator IS NULL OR s.forecast_actual_indicator = 'A')
GROUP BY 1

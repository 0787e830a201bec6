-- requires: settled_demand
SELECT settlement_date, count(*) AS periods,
       sum(CAST(embedded_wind_generation AS DOUBLE)) * 0.5 AS wind_mwh,
       sum(CAST(embedded_solar_generation AS DOUBLE)) * 0.5 AS solar_mwh,
       count(*) FILTER (WHERE forecast_actual_indicator = 'F') AS forecast_periods
FROM settled_demand
GROUP BY settlement_date

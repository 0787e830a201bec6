-- requires: settlement_spine latest_national_intensity latest_imbalance market_price latest_demand_outturn settled_demand generation_share_national
SELECT s.start_time, s.end_time, s.settlement_date, s.settlement_period,
       n.intensity_forecast, n.intensity_actual,
       i.system_buy_price, i.system_sell_price, i.net_imbalance_volume,
       p.market_price,
       o.national_demand AS outturn_demand,
       d.national_demand, d.embedded_wind_generation, d.embedded_solar_generation,
       CAST(CASE WHEN d.national_demand IS NOT NULL THEN
           coalesce(d.ifa_flow, 0) + coalesce(d.ifa2_flow, 0) + coalesce(d.eleclink_flow, 0)
           + coalesce(d.nsl_flow, 0) + coalesce(d.viking_flow, 0) + coalesce(d.britned_flow, 0)
           + coalesce(d.nemo_flow, 0) + coalesce(d.moyle_flow, 0) + coalesce(d.east_west_flow, 0)
           + coalesce(d.greenlink_flow, 0) END AS DECIMAL(18, 6)) AS net_import,
       g.renewable_perc
FROM settlement_spine s
LEFT JOIN latest_national_intensity n USING (start_time)
LEFT JOIN latest_imbalance i USING (start_time)
LEFT JOIN market_price p USING (start_time)
LEFT JOIN latest_demand_outturn o USING (start_time)
LEFT JOIN settled_demand d USING (start_time)
LEFT JOIN generation_share_national g USING (start_time)

-- requires: latest_imbalance latest_demand_forecast
SELECT i.start_time, i.created_datetime, i.system_buy_price, f.publish_time, f.national_demand_forecast
FROM latest_imbalance i
LEFT JOIN LATERAL (
    SELECT publish_time, national_demand_forecast FROM latest_demand_forecast f
    WHERE f.start_time = i.start_time AND f.publish_time <= i.created_datetime
    ORDER BY publish_time DESC LIMIT 1
) f ON true
WHERE i.start_time IS NOT NULL

-- requires: settled_demand
WITH l AS (
    UNPIVOT (SELECT settlement_period, ifa_flow, ifa2_flow, eleclink_flow, nsl_flow, viking_flow, britned_flow,
                    nemo_flow, moyle_flow, east_west_flow, greenlink_flow
             FROM settled_demand
             WHERE forecast_actual_indicator IS NULL OR forecast_actual_indicator = 'A')
    ON ifa_flow, ifa2_flow, eleclink_flow, nsl_flow, viking_flow, britned_flow, nemo_flow, moyle_flow,
       east_west_flow, greenlink_flow
    INTO NAME link VALUE flow
)
SELECT link, settlement_period, count(*) AS periods, avg(CAST(flow AS DOUBLE)) AS mean_flow
FROM l WHERE flow IS NOT NULL GROUP BY 1, 2

-- requires: settled_demand
WITH s AS (
    SELECT date_trunc('month', start_time)::DATE AS month, *
    FROM settled_demand
    WHERE forecast_actual_indicator IS NULL OR forecast_actual_indicator = 'A'
), l AS (
    UNPIVOT (SELECT month, ifa_flow, ifa2_flow, eleclink_flow, nsl_flow, viking_flow, britned_flow, nemo_flow,
                    moyle_flow, east_west_flow, greenlink_flow FROM s)
    ON ifa_flow, ifa2_flow, eleclink_flow, nsl_flow, viking_flow, britned_flow, nemo_flow, moyle_flow,
       east_west_flow, greenlink_flow
    INTO NAME link VALUE flow
)
SELECT link, month, count(*) AS periods,
       sum(greatest(CAST(flow AS DOUBLE), 0)) * 0.5 AS import_mwh,
       sum(greatest(-CAST(flow AS DOUBLE), 0)) * 0.5 AS export_mwh,
       sum(greatest(CAST(flow AS DOUBLE), 0)) * 0.5 - sum(greatest(-CAST(flow AS DOUBLE), 0)) * 0.5 AS net_mwh
FROM l
WHERE flow IS NOT NULL
GROUP BY link, month

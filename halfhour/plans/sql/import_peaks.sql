-- requires: settled_demand
WITH r AS (
    SELECT start_time,
           CAST(coalesce(ifa_flow, 0) + coalesce(ifa2_flow, 0) + coalesce(eleclink_flow, 0) + coalesce(nsl_flow, 0)
                + coalesce(viking_flow, 0) + coalesce(britned_flow, 0) + coalesce(nemo_flow, 0)
                + coalesce(moyle_flow, 0) + coalesce(east_west_flow, 0) + coalesce(greenlink_flow, 0) AS DOUBLE)
               AS net_import,
           CAST(national_demand AS DOUBLE) AS national_demand
    FROM settled_demand
    WHERE (forecast_actual_indicator IS NULL OR forecast_actual_indicator = 'A')
      AND national_demand IS NOT NULL AND national_demand <> 0
)
SELECT CAST(rank AS INTEGER) AS rank, start_time, net_import, national_demand, share
FROM (
    SELECT *, net_import / national_demand AS share,
           row_number() OVER (ORDER BY net_import / national_demand DESC, start_time) AS rank
    FROM r
)
WHERE rank <= 20

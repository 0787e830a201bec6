-- requires: settled_demand
WITH r AS (
    SELECT date_trunc('month', settlement_date)::DATE AS month, national_demand,
           greatest(coalesce(ifa_flow, 0), 0) + greatest(coalesce(ifa2_flow, 0), 0)
           + greatest(coalesce(eleclink_flow, 0), 0) + greatest(coalesce(nsl_flow, 0), 0)
           + greatest(coalesce(viking_flow, 0), 0) + greatest(coalesce(britned_flow, 0), 0)
           + greatest(coalesce(nemo_flow, 0), 0) + greatest(coalesce(moyle_flow, 0), 0)
           + greatest(coalesce(east_west_flow, 0), 0) + greatest(coalesce(greenlink_flow, 0), 0) AS imp,
           greatest(-coalesce(ifa_flow, 0), 0) + greatest(-coalesce(ifa2_flow, 0), 0)
           + greatest(-coalesce(eleclink_flow, 0), 0) + greatest(-coalesce(nsl_flow, 0), 0)
           + greatest(-coalesce(viking_flow, 0), 0) + greatest(-coalesce(britned_flow, 0), 0)
           + greatest(-coalesce(nemo_flow, 0), 0) + greatest(-coalesce(moyle_flow, 0), 0)
           + greatest(-coalesce(east_west_flow, 0), 0) + greatest(-coalesce(greenlink_flow, 0), 0) AS exp
    FROM settled_demand
    WHERE (forecast_actual_indicator IS NULL OR forecast_actual_indicator = 'A') AND national_demand IS NOT NULL
), m AS (
    SELECT month, count(*) AS n_periods, CAST(sum(imp) AS DOUBLE) AS gross_import,
           CAST(sum(exp) AS DOUBLE) AS gross_export, CAST(sum(national_demand) AS DOUBLE) AS demand
    FROM r GROUP BY month
)
SELECT month, n_periods, gross_import, gross_export, gross_import - gross_export AS net_import, demand,
       CASE WHEN demand <> 0 THEN gross_import / demand END AS import_share,
       CASE WHEN demand <> 0 THEN (gross_import - gross_export) / demand END AS net_import_share,
       CASE WHEN demand <> 0 THEN 1 - (gross_import - gross_export) / demand END AS domestic_share
FROM m

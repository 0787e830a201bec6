-- requires: latest_regional_intensity
WITH m AS (
    SELECT settlement_date, region_id, avg(intensity_forecast) AS m
    FROM latest_regional_intensity
    WHERE intensity_forecast IS NOT NULL
    GROUP BY settlement_date, region_id
)
SELECT settlement_date,
       arg_min(region_id, (m, region_id)) AS greenest_region, min(m) AS greenest_mean,
       arg_min(region_id, (-m, region_id)) AS dirtiest_region, max(m) AS dirtiest_mean,
       CAST(count(*) AS INTEGER) AS regions
FROM m
GROUP BY settlement_date

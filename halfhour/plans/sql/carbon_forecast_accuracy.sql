-- requires: latest_national_intensity
SELECT settlement_date,
       count(*) AS n,
       avg(e) AS bias,
       avg(abs(e)) AS mae,
       sqrt(avg(e * e)) AS rmse,
       avg(CASE WHEN a <> 0 THEN abs(e) / abs(a) END) AS mape
FROM (
    SELECT settlement_date, CAST(intensity_forecast AS DOUBLE) - intensity_actual AS e,
           CAST(intensity_actual AS DOUBLE) AS a
    FROM latest_national_intensity
    WHERE intensity_forecast IS NOT NULL AND intensity_actual IS NOT NULL
)
GROUP BY settlement_date

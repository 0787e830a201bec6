-- requires: latest_national_intensity market_price
WITH g AS (
    SELECT settlement_date AS d, start_time, coalesce(intensity_actual, intensity_forecast) AS v
    FROM latest_national_intensity
    WHERE coalesce(intensity_actual, intensity_forecast) IS NOT NULL
), c AS (
    SELECT CAST(start_time AS DATE) AS d, start_time, market_price AS v
    FROM market_price
    WHERE market_price IS NOT NULL
), gb AS (
    SELECT d, arg_min(start_time, (v, start_time)) AS s, min(v) AS v FROM g GROUP BY d
), cb AS (
    SELECT d, arg_min(start_time, (v, start_time)) AS s, min(v) AS v FROM c GROUP BY d
)
SELECT coalesce(gb.d, cb.d) AS settlement_date,
       gb.s AS greenest_start, gb.v AS greenest_intensity,
       cb.s AS cheapest_start, cb.v AS cheapest_price,
       gb.s = cb.s AS same_period
FROM gb FULL OUTER JOIN cb ON gb.d = cb.d

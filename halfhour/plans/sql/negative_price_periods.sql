-- requires: half_hour_fact
SELECT date_trunc('month', settlement_date)::DATE AS month,
       count(*) AS n_periods,
       count(*) FILTER (WHERE system_buy_price < 0) AS n_negative,
       avg(renewable_perc) FILTER (WHERE system_buy_price < 0) AS mean_renewables_negative,
       avg(renewable_perc) FILTER (WHERE system_buy_price >= 0) AS mean_renewables_other,
       CAST(min(system_buy_price) AS DOUBLE) AS min_price
FROM half_hour_fact
WHERE system_buy_price IS NOT NULL
GROUP BY 1

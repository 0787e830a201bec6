-- Every half-hour of 2024-2027, UTC.
SELECT start_time, start_time + INTERVAL 30 MINUTE AS end_time,
       CAST(start_time AS DATE) AS settlement_date,
       CAST(hour(start_time) * 2 + minute(start_time) // 30 + 1 AS INTEGER) AS settlement_period
FROM (
    SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2027-12-31 23:30:00',
                                  INTERVAL 30 MINUTE)) AS start_time
)

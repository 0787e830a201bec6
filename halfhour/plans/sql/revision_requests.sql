-- Requests per scheduler tick: latest windows and revision sweeps.
WITH r AS (
    SELECT run_id, mode, as_of AT TIME ZONE 'UTC' AS as_of,
           date_trunc('minute', as_of AT TIME ZONE 'UTC') AS now_min,
           CAST(as_of AT TIME ZONE 'Europe/London' AS DATE) AS today
    FROM refresh_runs
), c AS (
    SELECT DISTINCT ON (source, endpoint) * FROM endpoint_catalogue
), plan AS (
    SELECT 'latest' AS mode, * FROM c
    UNION ALL SELECT 'daily', * FROM c WHERE sweep_hours IS NOT NULL OR daily_sweep_dates IS NOT NULL
    UNION ALL SELECT 'weekly', * FROM c WHERE weekly_sweep_dates IS NOT NULL
), j AS (
    SELECT r.*, p.source, p.endpoint, p.request_kind, p.latest_window, p.sweep_hours, p.daily_sweep_dates,
           p.weekly_sweep_dates
    FROM r JOIN plan p ON p.mode = r.mode
), dated AS (
    SELECT *, CASE WHEN mode = 'latest' AND latest_window = 'yesterday_today' AND request_kind = 'date' THEN 2
                   WHEN mode = 'daily' AND request_kind = 'date' THEN daily_sweep_dates
                   WHEN mode = 'weekly' AND request_kind = 'date' THEN weekly_sweep_dates END AS n
    FROM j
)
SELECT run_id, source, endpoint, 1 AS request_no, CAST(NULL AS TIMESTAMP) AS from_ts, CAST(NULL AS TIMESTAMP) AS to_ts,
       CAST(NULL AS DATE) AS from_date, CAST(NULL AS DATE) AS to_date
FROM j
WHERE mode = 'latest' AND (latest_window = 'current_period'
      OR (latest_window = 'rolling' AND hour(as_of) IN (10, 22) AND minute(as_of) < 30))
UNION ALL
SELECT run_id, source, endpoint, 1, now_min - INTERVAL 2 HOUR, now_min, NULL, NULL
FROM j WHERE mode = 'latest' AND latest_window = 'last_2_hours'
UNION ALL
SELECT run_id, source, endpoint, 1, NULL, NULL, today - 1, today
FROM j WHERE mode = 'latest' AND latest_window = 'yesterday_today' AND request_kind = 'dates'
UNION ALL
SELECT run_id, source, endpoint, 1, now_min - sweep_hours * INTERVAL 1 HOUR, now_min, NULL, NULL
FROM j WHERE mode = 'daily' AND sweep_hours IS NOT NULL
UNION ALL
SELECT run_id, source, endpoint, CAST(row_number() OVER (PARTITION BY run_id, endpoint ORDER BY d) AS INTEGER),
       NULL, NULL, CAST(d AS DATE), CAST(d AS DATE)
FROM (SELECT *, unnest(generate_series(today - (n - 1), today, INTERVAL 1 DAY)) AS d FROM dated WHERE n > 0)

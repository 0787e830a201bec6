-- Per source: runs, errors, duration percentiles and the longest pause, from distinct parsable lines.
WITH l AS (
    SELECT DISTINCT line FROM probe_log
), p AS (
    SELECT line, string_split(line, ',') AS f FROM l
), parsed AS (
    SELECT try_strptime(f[1], ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) AS ts,
           f[2] AS source, f[3] AS status, TRY_CAST(f[4] AS DOUBLE) AS duration_s
    FROM p
    WHERE len(f) >= 5
), ok AS (
    SELECT (ts AT TIME ZONE 'UTC') AS logged_at, source, status, duration_s
    FROM parsed WHERE ts IS NOT NULL AND duration_s IS NOT NULL
), g AS (
    SELECT *, epoch(logged_at - lag(logged_at) OVER (PARTITION BY source ORDER BY logged_at)) AS pause FROM ok
)
SELECT source, count(*) AS runs, count(*) FILTER (WHERE status = 'error') AS errors,
       quantile_cont(duration_s, 0.5) AS p50_s, quantile_cont(duration_s, 0.95) AS p95_s, max(duration_s) AS max_s,
       max(pause) AS longest_pause_s, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM g GROUP BY source

-- requires: backfill_requests revision_requests
WITH q AS (
    SELECT 'backfill' AS origin, span_id AS origin_id, source, endpoint, request_no, from_ts, to_ts, from_date, to_date, year FROM backfill_requests
    UNION ALL SELECT 'refresh', run_id, source, endpoint, request_no, from_ts, to_ts, from_date, to_date, NULL FROM revision_requests
), s AS (
    SELECT *, CASE WHEN year IS NOT NULL THEN CAST(year AS VARCHAR)
                   WHEN from_ts IS NOT NULL OR to_ts IS NOT NULL OR from_date IS NOT NULL OR to_date IS NOT NULL THEN 'range'
                   ELSE 'latest' END AS scope
    FROM q
), a AS (
    SELECT DISTINCT source, endpoint, scope, url_template AS u FROM endpoint_addresses
)
SELECT s.origin, s.origin_id, s.source, s.endpoint, s.request_no,
       CASE WHEN (contains(u, '{from_ts}') AND from_ts IS NULL) OR (contains(u, '{to_ts}') AND to_ts IS NULL)
              OR (contains(u, '{from_date}') AND from_date IS NULL) OR (contains(u, '{to_date}') AND to_date IS NULL) THEN NULL
            ELSE replace(replace(replace(replace(u,
                     '{from_ts}', coalesce(strftime(from_ts, '%Y-%m-%dT%H:%MZ'), '')), '{to_ts}', coalesce(strftime(to_ts, '%Y-%m-%dT%H:%MZ'), '')),
                     '{from_date}', coalesce(CAST(from_date AS VARCHAR), '')), '{to_date}', coalesce(CAST(to_date AS VARCHAR), ''))
       END AS url
FROM s LEFT JOIN a USING (source, endpoint, scope)

-- History requests per span and endpoint.
WITH j AS (
    SELECT s.span_id, c.source, c.endpoint, c.request_kind, c.chunk_days, c.years, s.first_date, s.last_date
    FROM backfill_spans s
    JOIN (SELECT DISTINCT ON (source, endpoint) * FROM endpoint_catalogue) c
      ON c.source = s.source AND (s.endpoint IS NULL OR s.endpoint = c.endpoint)
    WHERE s.first_date <= s.last_date
), ranged AS (
    SELECT *,
           CASE WHEN source = 'carbon_intensity' THEN CAST(first_date AS TIMESTAMP)
                ELSE (CAST(first_date AS TIMESTAMP) AT TIME ZONE 'Europe/London') AT TIME ZONE 'UTC' END AS rs,
           CASE WHEN source = 'carbon_intensity' THEN CAST(last_date + 1 AS TIMESTAMP)
                ELSE (CAST(last_date + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/London') AT TIME ZONE 'UTC' END AS re
    FROM j
    WHERE request_kind IN ('instants', 'publish_instants', 'dates')
), chunks AS (
    SELECT *, unnest(range(0, CAST(ceil(epoch(re - rs) / (chunk_days * 86400.0)) AS BIGINT))) AS i
    FROM ranged
    WHERE re > rs
), c2 AS (
    SELECT *, rs + i * chunk_days * INTERVAL 1 DAY AS cs,
           least(rs + (i + 1) * chunk_days * INTERVAL 1 DAY, re) AS ce
    FROM chunks
)
SELECT span_id, source, endpoint, CAST(i + 1 AS INTEGER) AS request_no,
       CASE WHEN request_kind <> 'dates' THEN cs END AS from_ts,
       CASE WHEN request_kind <> 'dates' THEN ce END AS to_ts,
       CASE WHEN request_kind = 'dates' THEN CAST(cs AS DATE) END AS from_date,
       CASE WHEN request_kind = 'dates' THEN CAST(ce AS DATE) END AS to_date,
       CAST(NULL AS INTEGER) AS year
FROM c2
UNION ALL
SELECT span_id, source, endpoint, CAST(row_number() OVER (PARTITION BY span_id, endpoint ORDER BY d) AS INTEGER),
       NULL, NULL, CAST(d AS DATE), CAST(d AS DATE), NULL
FROM (SELECT *, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS d FROM j WHERE request_kind = 'date')
UNION ALL
SELECT span_id, source, endpoint, CAST(row_number() OVER (PARTITION BY span_id, endpoint ORDER BY y) AS INTEGER),
       NULL, NULL, NULL, NULL, CAST(y AS INTEGER)
FROM (SELECT *, unnest(years) AS y FROM j WHERE request_kind = 'year')
WHERE y BETWEEN year(first_date) AND year(last_date)

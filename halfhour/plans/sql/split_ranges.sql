-- Each non-reversed span's London range cut into 14-day (336-hour) chunks of elapsed time.
WITH r AS (
    SELECT span_id,
           (CAST(first_date AS TIMESTAMP) AT TIME ZONE 'Europe/London') AT TIME ZONE 'UTC' AS s,
           (CAST(last_date + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/London') AT TIME ZONE 'UTC' AS e
    FROM backfill_spans
    WHERE first_date <= last_date
), c AS (
    SELECT span_id, s, e, unnest(range(0, CAST(ceil(epoch(e - s) / (336 * 3600.0)) AS BIGINT))) AS i
    FROM r
    WHERE e > s
)
SELECT span_id, CAST(i + 1 AS INTEGER) AS chunk_no, s + i * INTERVAL 336 HOUR AS chunk_start,
       least(s + (i + 1) * INTERVAL 336 HOUR, e) AS chunk_end
FROM c

-- Each span's London dates as a UTC instant range.
SELECT span_id, s AS utc_start, e AS utc_end, CAST(epoch(e - s) / 3600 AS INTEGER) AS hours
FROM (
    SELECT span_id,
           (CAST(first_date AS TIMESTAMP) AT TIME ZONE 'Europe/London') AT TIME ZONE 'UTC' AS s,
           (CAST(last_date + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/London') AT TIME ZONE 'UTC' AS e
    FROM backfill_spans
    WHERE first_date <= last_date
)

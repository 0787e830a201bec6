-- One row per date of each span, both ends included.
SELECT span_id, CAST(d AS DATE) AS day
FROM (
    SELECT span_id, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS d
    FROM backfill_spans
    WHERE first_date <= last_date
)

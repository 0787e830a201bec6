-- Market-index responses landed at or after 2026-01-01 00:00 UTC.
SELECT id AS raw_id, ingested_at AT TIME ZONE 'UTC' AS ingested_at, payload
FROM elexon_raw
WHERE endpoint = 'market-index' AND ingested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'

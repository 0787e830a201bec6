-- London-clock days of the demand feed without exactly their expected periods.
WITH src AS (
    SELECT CASE WHEN json_valid(payload) THEN json_extract(payload, '$.result.records') END AS arr FROM neso_raw
), rec AS (
    SELECT unnest(CAST(arr AS JSON[])) AS e FROM src WHERE json_type(arr) = 'ARRAY'
), l AS (
    SELECT DISTINCT TRY_CAST(substr(e ->> 'SETTLEMENT_DATE', 1, 10) AS DATE) AS local_date,
           TRY_CAST(e ->> 'SETTLEMENT_PERIOD' AS INTEGER) AS p
    FROM rec
), x AS (
    SELECT *, CAST(epoch(((CAST(local_date + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/London'))
                   - ((CAST(local_date AS TIMESTAMP) AT TIME ZONE 'Europe/London'))) / 1800 AS INTEGER) AS expected
    FROM l WHERE local_date IS NOT NULL
), g AS (
    SELECT local_date, expected,
           CAST(count(*) FILTER (WHERE p BETWEEN 1 AND expected) AS INTEGER) AS seen,
           CAST(count(*) FILTER (WHERE p < 1 OR p > expected) AS INTEGER) AS out_of_range
    FROM x GROUP BY local_date, expected
)
SELECT * FROM g WHERE seen <> expected OR out_of_range > 0

-- requires: accepted_range_check
SELECT model, column_name, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN failures <= 100 THEN 'warn' ELSE 'error' END AS grade
FROM accepted_range_check

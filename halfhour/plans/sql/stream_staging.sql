-- requires: publish_staging
-- Rows staged per model by the stream, equal to batch staging.
SELECT * FROM publish_staging WHERE model <> 'dim_settlement_period'

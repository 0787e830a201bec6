-- requires: latest_imbalance
-- A stream fed the whole log ends equal to its batch job.
SELECT * FROM latest_imbalance

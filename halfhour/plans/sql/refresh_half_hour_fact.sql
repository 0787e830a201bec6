-- requires: half_hour_fact
-- A fact that is kept up to date ends equal to one built at once.
SELECT * FROM half_hour_fact

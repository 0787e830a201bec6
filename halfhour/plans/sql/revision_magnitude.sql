-- requires: revision_history
-- Distance between the first and last version of each imbalance price, per month.
WITH ends AS (
    SELECT start_time, min(version_no) AS lo, max(version_no) AS hi
    FROM revision_history WHERE start_time IS NOT NULL GROUP BY start_time
), moves AS (
    SELECT e.start_time, p.price,
           CAST(CASE p.price WHEN 'system_buy_price' THEN l.system_buy_price - f.system_buy_price
                             ELSE l.system_sell_price - f.system_sell_price END AS DOUBLE) AS move
    FROM ends e
    JOIN revision_history f ON f.start_time = e.start_time AND f.version_no = e.lo
    JOIN revision_history l ON l.start_time = e.start_time AND l.version_no = e.hi
    CROSS JOIN (VALUES ('system_buy_price'), ('system_sell_price')) p(price)
)
SELECT date_trunc('month', start_time)::DATE AS month, price, count(*) AS n,
       count(*) FILTER (WHERE move <> 0) AS changed, avg(abs(move)) AS mean_abs_move, max(abs(move)) AS max_abs_move
FROM moves WHERE move IS NOT NULL GROUP BY 1, 2

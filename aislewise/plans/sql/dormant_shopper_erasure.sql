-- Rows per store of shoppers whose every row is over a year older than the latest of all.
WITH b AS (SELECT store_id, user_id, ts, true AS ping FROM ping_log UNION ALL SELECT store_id, user_id, ts, false FROM checkout_log),
g AS (SELECT user_id FROM b WHERE user_id IS NOT NULL GROUP BY user_id
      HAVING max(ts) < (SELECT max(ts) FROM b) - INTERVAL 365 DAY),
m AS (SELECT b.*, g.user_id IS NOT NULL AS gone FROM b LEFT JOIN g ON b.user_id = g.user_id)
SELECT store_id, count(*) FILTER (ping) AS pings, count(*) FILTER (ping AND gone) AS pings_erased,
       count(*) FILTER (NOT ping) AS checkouts, count(*) FILTER (NOT ping AND gone) AS checkouts_erased,
       count(DISTINCT user_id) FILTER (gone) AS shoppers_erased
FROM m GROUP BY store_id

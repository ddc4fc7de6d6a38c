-- Most shoppers present in a store at one instant of each day: every arrival, and every midnight
-- that someone stays over, is compared with all visits.
WITH p AS (SELECT DISTINCT store_id, user_id, ts FROM ping_log WHERE user_id IS NOT NULL),
s AS (SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM p
      WINDOW w AS (PARTITION BY store_id, user_id ORDER BY ts)),
n AS (SELECT *, sum(new) OVER (PARTITION BY store_id, user_id ORDER BY ts) AS visit FROM s),
v AS (SELECT store_id, user_id, visit, min(ts) AS a, max(ts) AS b FROM n GROUP BY ALL),
i AS (SELECT DISTINCT store_id, a AS ts FROM v
      UNION SELECT store_id, UNNEST(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b, INTERVAL 1 DAY)) FROM v),
c AS (SELECT i.store_id, i.ts, count(*) AS n FROM i JOIN v ON i.store_id = v.store_id AND i.ts BETWEEN v.a AND v.b GROUP BY ALL)
SELECT store_id, CAST(ts AS DATE) AS date, max(n) AS peak, arg_min(ts, (-n, ts)) AS peak_ts FROM c GROUP BY ALL

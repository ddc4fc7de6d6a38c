-- Visits per shopper and store: a ping 30 minutes or more after the previous one starts a new visit.
WITH p AS (
  SELECT store_id, user_id, timezone('UTC', ts) AS ts FROM ping_log WHERE user_id IS NOT NULL
), g AS (
  SELECT *, lag(ts) OVER (PARTITION BY store_id, user_id ORDER BY ts) AS prev FROM p
), n AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY store_id, user_id ORDER BY ts
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
  FROM g
)
SELECT store_id, user_id, CAST(visit_no AS INTEGER) AS visit_no, min(ts) AS visit_start, max(ts) AS visit_end,
       count(*) AS pings, CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS dwell_s
FROM n GROUP BY store_id, user_id, visit_no

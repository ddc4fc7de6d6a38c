-- Moves between neighbouring pings at different racks, less than half an hour apart.
WITH p AS (SELECT DISTINCT store_id, user_id, ts, rack_id FROM ping_log
           WHERE user_id IS NOT NULL AND rack_id IN (SELECT rack_id FROM racks)),
n AS (SELECT *, lag(rack_id) OVER w AS from_rack, lag(ts) OVER w AS before FROM p
      WINDOW w AS (PARTITION BY store_id, user_id ORDER BY ts, rack_id))
SELECT store_id, from_rack, rack_id AS to_rack, count(*) AS moves, count(DISTINCT user_id) AS shoppers
FROM n WHERE from_rack <> rack_id AND ts - before < INTERVAL 30 MINUTE GROUP BY ALL

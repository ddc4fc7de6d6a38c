-- Pings and checkouts per store and UTC event day, those stored over an hour late, and the longest delay.
WITH p AS (
  SELECT store_id, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS pings,
         count(*) FILTER (WHERE floor(epoch(recorded_at)) - floor(epoch(ts)) > 3600) AS late_pings,
         max(CAST(floor(epoch(recorded_at)) - floor(epoch(ts)) AS BIGINT)) AS mp
  FROM ping_log GROUP BY ALL
), c AS (
  SELECT store_id, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS checkouts,
         count(*) FILTER (WHERE floor(epoch(recorded_at)) - floor(epoch(ts)) > 3600) AS late_checkouts,
         max(CAST(floor(epoch(recorded_at)) - floor(epoch(ts)) AS BIGINT)) AS mc
  FROM checkout_log GROUP BY ALL
)
SELECT coalesce(p.store_id, c.store_id) AS store_id, coalesce(p.date, c.date) AS date,
       coalesce(pings, 0) AS pings, coalesce(late_pings, 0) AS late_pings,
       coalesce(checkouts, 0) AS checkouts, coalesce(late_checkouts, 0) AS late_checkouts,
       greatest(mp, mc) AS max_delay_s
FROM p FULL OUTER JOIN c ON p.store_id = c.store_id AND p.date = c.date

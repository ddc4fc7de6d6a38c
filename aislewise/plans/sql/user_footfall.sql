-- Pings per shopper.
SELECT user_id, count(*) AS footfall FROM ping_log WHERE user_id IS NOT NULL GROUP BY ALL

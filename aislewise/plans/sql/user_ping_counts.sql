-- Rack pings per shopper and organisation.
SELECT user_id, org_id, count(rack_id) AS n FROM ping_log WHERE user_id IS NOT NULL GROUP BY ALL

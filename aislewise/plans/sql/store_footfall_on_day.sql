-- Identified pings per store on 2024-03-15 (UTC).
SELECT DATE '2024-03-15' AS date, org_id, store_id, count(user_id) AS footfall
FROM ping_log WHERE CAST(timezone('UTC', ts) AS DATE) = DATE '2024-03-15' GROUP BY ALL

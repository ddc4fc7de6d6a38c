-- Pings per shopper and store on 2024-03-15 (UTC).
SELECT user_id, org_id, store_id, count(*) AS n
FROM ping_log WHERE CAST(timezone('UTC', ts) AS DATE) = DATE '2024-03-15' AND user_id IS NOT NULL
GROUP BY ALL

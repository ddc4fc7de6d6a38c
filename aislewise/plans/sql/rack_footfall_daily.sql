-- Pings per rack and UTC date across all stores.
SELECT CAST(timezone('UTC', ts) AS DATE) AS date, rack_id, count(*) AS footfall
FROM ping_log WHERE rack_id IS NOT NULL GROUP BY ALL

-- The busiest rack of all time.
SELECT CAST(row_number() OVER (ORDER BY footfall DESC, rack_id) AS INTEGER) AS rank, rack_id, footfall
FROM (SELECT rack_id, count(*) AS footfall FROM ping_log WHERE rack_id IS NOT NULL GROUP BY rack_id)
QUALIFY rank <= 1

-- The earliest ping; ties by user then rack, nulls last.
SELECT user_id, rack_id, timezone('UTC', ts) AS ts FROM ping_log
ORDER BY ts, user_id ASC NULLS LAST, rack_id ASC NULLS LAST LIMIT 1

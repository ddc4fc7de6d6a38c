-- Each ping with the start of its epoch-aligned 30-second bucket.
SELECT user_id, rack_id, timezone('UTC', ts) AS ts,
       timezone('UTC', to_timestamp(floor(epoch(ts) / 30) * 30)) AS bucket_start
FROM ping_log

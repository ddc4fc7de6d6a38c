-- The ping log without exact repeats.
SELECT DISTINCT event_id, user_id, org_id, store_id, rack_id, loc_event_type, timezone('UTC', ts) AS ts,
       timezone('UTC', recorded_at) AS recorded_at, wire_format
FROM ping_log

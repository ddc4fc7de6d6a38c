-- Pings of shoppers with no checkout in that store on that UTC date (null users match).
SELECT event_id, user_id, org_id, store_id, rack_id, loc_event_type, timezone('UTC', ts) AS ts,
       timezone('UTC', recorded_at) AS recorded_at, wire_format
FROM ping_log p
WHERE NOT EXISTS (
  SELECT 1 FROM checkout_log c
  WHERE c.store_id = p.store_id
    AND CAST(timezone('UTC', c.ts) AS DATE) = CAST(timezone('UTC', p.ts) AS DATE)
    AND c.user_id IS NOT DISTINCT FROM p.user_id)

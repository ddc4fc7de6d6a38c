-- New or repeat label per shopper, store and period.
SELECT org_id, store_id, timezone('UTC', ts) AS ts, user_id, count(*) AS visit_count,
       CASE WHEN count(*) = 1 THEN 'new' ELSE 'repeat' END AS visitor_type
FROM ping_log WHERE user_id IS NOT NULL GROUP BY ALL

-- New or repeat label per shopper, store and period.
SELECT org_id, store_id, CAST(year(timezone('UTC', ts)) AS INTEGER) AS year, CAST(month(timezone('UTC', ts)) AS INTEGER) AS month, CAST(day(timezone('UTC', ts)) AS INTEGER) AS day, user_id, count(*) AS visit_count,
       CASE WHEN count(*) = 1 THEN 'new' ELSE 'repeat' END AS visitor_type
FROM ping_log WHERE user_id IS NOT NULL GROUP BY ALL

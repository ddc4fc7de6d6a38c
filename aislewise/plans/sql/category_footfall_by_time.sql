-- Pings per store, exact timestamp and category.
WITH dim AS (SELECT c.rack_id, r.store_id, c.category_id, c.category_name FROM categories c JOIN racks r ON c.rack_id = r.rack_id),
pc AS (SELECT p.user_id, p.org_id, p.store_id, p.rack_id, timezone('UTC', p.ts) AS ts, d.category_id, d.category_name FROM ping_log p JOIN dim d ON p.rack_id = d.rack_id)
SELECT org_id, store_id, ts, category_id, category_name, count(*) AS footfall
FROM pc GROUP BY ALL

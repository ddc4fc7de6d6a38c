-- Top three categories by footfall per store and period.
WITH dim AS (SELECT c.rack_id, r.store_id, c.category_id, c.category_name FROM categories c JOIN racks r ON c.rack_id = r.rack_id),
lines AS (SELECT order_id, user_id, org_id, store_id, timezone('UTC', ts) AS ts, i.order_item_id AS order_item_id, i.product_id AS product_id, i.category_id AS category_id, i.quantity AS quantity, i.unit_price AS unit_price, i.discount AS discount, timezone('UTC', i.item_ts) AS item_ts FROM (SELECT order_id, user_id, org_id, store_id, ts, UNNEST(items) AS i FROM checkout_log)),
lc AS (SELECT l.order_id, l.user_id, l.org_id, l.store_id, l.ts, l.product_id, l.category_id, l.quantity, l.unit_price, l.discount, d.category_name FROM lines l JOIN dim d ON l.category_id = CAST(d.category_id AS VARCHAR)),
pc AS (SELECT p.user_id, p.org_id, p.store_id, p.rack_id, timezone('UTC', p.ts) AS ts, d.category_id, d.category_name FROM ping_log p JOIN dim d ON p.rack_id = d.rack_id),
g AS (SELECT grain FROM (VALUES ('day'), ('month'), ('year')) t(grain)),
s AS (SELECT pc.store_id, g.grain, CAST(CASE g.grain WHEN 'day' THEN CAST(pc.ts AS DATE) WHEN 'month' THEN date_trunc('month', CAST(pc.ts AS DATE)) ELSE date_trunc('year', CAST(pc.ts AS DATE)) END AS DATE) AS st, pc.category_name, count(*) AS footfall
      FROM pc CROSS JOIN g GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id, grain, st ORDER BY footfall DESC, category_name) AS rnk FROM s)
SELECT store_id, grain, CAST(year(st) AS INTEGER) AS year, CAST(CASE WHEN grain <> 'year' THEN month(st) END AS INTEGER) AS month, CAST(CASE WHEN grain = 'day' THEN day(st) END AS INTEGER) AS day, category_name, footfall, CAST(rnk AS INTEGER) AS rank
FROM r WHERE rnk <= 3

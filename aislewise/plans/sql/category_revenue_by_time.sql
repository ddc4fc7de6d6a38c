-- Order lines per store, exact order time and category: CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS revenue.
WITH dim AS (SELECT c.rack_id, r.store_id, c.category_id, c.category_name FROM categories c JOIN racks r ON c.rack_id = r.rack_id),
lines AS (SELECT order_id, user_id, org_id, store_id, timezone('UTC', ts) AS ts, i.order_item_id AS order_item_id, i.product_id AS product_id, i.category_id AS category_id, i.quantity AS quantity, i.unit_price AS unit_price, i.discount AS discount, timezone('UTC', i.item_ts) AS item_ts FROM (SELECT order_id, user_id, org_id, store_id, ts, UNNEST(items) AS i FROM checkout_log)),
lc AS (SELECT l.order_id, l.user_id, l.org_id, l.store_id, l.ts, l.product_id, l.category_id, l.quantity, l.unit_price, l.discount, d.category_name FROM lines l JOIN dim d ON l.category_id = CAST(d.category_id AS VARCHAR))
SELECT org_id, store_id, ts, category_id, category_name, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS revenue
FROM lc GROUP BY ALL

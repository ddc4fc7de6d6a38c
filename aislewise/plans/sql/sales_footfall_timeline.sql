-- Daily revenue and new and returning shoppers per store, with shares of the month.
WITH dim AS (SELECT c.rack_id, r.store_id, c.category_id, c.category_name FROM categories c JOIN racks r ON c.rack_id = r.rack_id),
lines AS (SELECT order_id, user_id, org_id, store_id, timezone('UTC', ts) AS ts, i.order_item_id AS order_item_id, i.product_id AS product_id, i.category_id AS category_id, i.quantity AS quantity, i.unit_price AS unit_price, i.discount AS discount, timezone('UTC', i.item_ts) AS item_ts FROM (SELECT order_id, user_id, org_id, store_id, ts, UNNEST(items) AS i FROM checkout_log)),
lc AS (SELECT l.order_id, l.user_id, l.org_id, l.store_id, l.ts, l.product_id, l.category_id, l.quantity, l.unit_price, l.discount, d.category_name FROM lines l JOIN dim d ON l.category_id = CAST(d.category_id AS VARCHAR)),
pc AS (SELECT p.user_id, p.org_id, p.store_id, p.rack_id, timezone('UTC', p.ts) AS ts, d.category_id, d.category_name FROM ping_log p JOIN dim d ON p.rack_id = d.rack_id),
g AS (SELECT grain FROM (VALUES ('day'), ('month'), ('year')) t(grain)),
sale AS (SELECT store_id, CAST(ts AS DATE) AS date, sum(unit_price * quantity) AS sale FROM lc GROUP BY ALL),
pu AS (SELECT store_id, CAST(timezone('UTC', ts) AS DATE) AS date, user_id, count(*) AS n
       FROM ping_log WHERE user_id IS NOT NULL GROUP BY ALL),
v AS (SELECT store_id, date, count(*) FILTER (WHERE n = 1) AS nv, count(*) FILTER (WHERE n > 1) AS ov FROM pu GROUP BY ALL),
k AS (SELECT DISTINCT store_id, CAST(timezone('UTC', ts) AS DATE) AS date FROM ping_log
      UNION SELECT store_id, date FROM sale),
f AS (SELECT k.store_id, k.date, coalesce(sale.sale, 0) AS sale, coalesce(v.nv, 0) AS nv, coalesce(v.ov, 0) AS ov
      FROM k LEFT JOIN sale ON k.store_id = sale.store_id AND k.date = sale.date
             LEFT JOIN v ON k.store_id = v.store_id AND k.date = v.date)
SELECT store_id, date, CAST(sale AS DECIMAL(38,2)) AS sale,
       100 * CAST(sale AS DOUBLE) / nullif(CAST(sum(sale) OVER w AS DOUBLE), 0) AS sale_pct,
       nv + ov AS total_visitors,
       nv AS new_visitors, 100 * CAST(nv AS DOUBLE) / nullif(CAST(sum(nv) OVER w AS DOUBLE), 0) AS new_pct,
       ov AS old_visitors, 100 * CAST(ov AS DOUBLE) / nullif(CAST(sum(ov) OVER w AS DOUBLE), 0) AS old_pct
FROM f WINDOW w AS (PARTITION BY store_id, date_trunc('month', date))

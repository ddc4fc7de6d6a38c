-- Revenue, visitors and conversion per store, period and category name.
WITH dim AS (SELECT c.rack_id, r.store_id, c.category_id, c.category_name FROM categories c JOIN racks r ON c.rack_id = r.rack_id),
lines AS (SELECT order_id, user_id, org_id, store_id, timezone('UTC', ts) AS ts, i.order_item_id AS order_item_id, i.product_id AS product_id, i.category_id AS category_id, i.quantity AS quantity, i.unit_price AS unit_price, i.discount AS discount, timezone('UTC', i.item_ts) AS item_ts FROM (SELECT order_id, user_id, org_id, store_id, ts, UNNEST(items) AS i FROM checkout_log)),
lc AS (SELECT l.order_id, l.user_id, l.org_id, l.store_id, l.ts, l.product_id, l.category_id, l.quantity, l.unit_price, l.discount, d.category_name FROM lines l JOIN dim d ON l.category_id = CAST(d.category_id AS VARCHAR)),
pc AS (SELECT p.user_id, p.org_id, p.store_id, p.rack_id, timezone('UTC', p.ts) AS ts, d.category_id, d.category_name FROM ping_log p JOIN dim d ON p.rack_id = d.rack_id),
g AS (SELECT grain FROM (VALUES ('day'), ('month'), ('year')) t(grain)),
pcu AS (SELECT DISTINCT pc.store_id, g.grain, CAST(CASE g.grain WHEN 'day' THEN CAST(pc.ts AS DATE) WHEN 'month' THEN date_trunc('month', CAST(pc.ts AS DATE)) ELSE date_trunc('year', CAST(pc.ts AS DATE)) END AS DATE) AS st, pc.category_name, pc.user_id
        FROM pc CROSS JOIN g WHERE pc.user_id IS NOT NULL),
lcu AS (SELECT DISTINCT lc.store_id, g.grain, CAST(CASE g.grain WHEN 'day' THEN CAST(lc.ts AS DATE) WHEN 'month' THEN date_trunc('month', CAST(lc.ts AS DATE)) ELSE date_trunc('year', CAST(lc.ts AS DATE)) END AS DATE) AS st, lc.category_name, lc.user_id
        FROM lc CROSS JOIN g WHERE lc.user_id IS NOT NULL),
vis AS (SELECT a.store_id, a.grain, a.st, a.category_name, count(*) AS visitors, count(b.user_id) AS converted
        FROM pcu a LEFT JOIN lcu b ON a.store_id = b.store_id AND a.grain = b.grain AND a.st = b.st
             AND a.category_name = b.category_name AND a.user_id = b.user_id
        GROUP BY ALL),
sal AS (SELECT lc.store_id, g.grain, CAST(CASE g.grain WHEN 'day' THEN CAST(lc.ts AS DATE) WHEN 'month' THEN date_trunc('month', CAST(lc.ts AS DATE)) ELSE date_trunc('year', CAST(lc.ts AS DATE)) END AS DATE) AS st, lc.category_name,
               sum(lc.unit_price * lc.quantity) AS sale
        FROM lc CROSS JOIN g GROUP BY ALL),
pres AS (SELECT DISTINCT pc.store_id, g.grain, CAST(CASE g.grain WHEN 'day' THEN CAST(pc.ts AS DATE) WHEN 'month' THEN date_trunc('month', CAST(pc.ts AS DATE)) ELSE date_trunc('year', CAST(pc.ts AS DATE)) END AS DATE) AS st, pc.category_name FROM pc CROSS JOIN g
         UNION SELECT store_id, grain, st, category_name FROM sal),
f AS (SELECT p.store_id, p.grain, p.st, p.category_name, coalesce(s.sale, 0) AS sale,
             coalesce(v.visitors, 0) AS visitors, coalesce(v.converted, 0) AS converted
      FROM pres p
      LEFT JOIN sal s ON p.store_id = s.store_id AND p.grain = s.grain AND p.st = s.st AND p.category_name = s.category_name
      LEFT JOIN vis v ON p.store_id = v.store_id AND p.grain = v.grain AND p.st = v.st AND p.category_name = v.category_name)
SELECT store_id, grain, CAST(year(st) AS INTEGER) AS year, CAST(CASE WHEN grain <> 'year' THEN month(st) END AS INTEGER) AS month, CAST(CASE WHEN grain = 'day' THEN day(st) END AS INTEGER) AS day, category_name, CAST(sale AS DECIMAL(38,2)) AS sale,
       100 * CAST(sale AS DOUBLE) / nullif(CAST(sum(sale) OVER w AS DOUBLE), 0) AS sale_pct,
       visitors, 100 * CAST(visitors AS DOUBLE) / nullif(CAST(sum(visitors) OVER w AS DOUBLE), 0) AS visitors_pct,
       converted, 100 * CAST(converted AS DOUBLE) / nullif(CAST(visitors AS DOUBLE), 0) AS converted_pct,
       visitors - converted AS failed,
       100 * CAST(visitors - converted AS DOUBLE) / nullif(CAST(visitors AS DOUBLE), 0) AS failed_pct
FROM f WINDOW w AS (PARTITION BY store_id, grain, st)

-- Pairs of categories held by the same order, with their lift over chance.
WITH d AS (SELECT c.rack_id, CAST(c.category_id AS VARCHAR) AS category_id, c.category_name FROM categories c JOIN racks r ON c.rack_id = r.rack_id),
l AS (SELECT o.store_id, o.order_id, o.user_id, o.ts, d.category_id, d.category_name, d.rack_id
      FROM (SELECT store_id, order_id, user_id, ts, UNNEST(items) AS i FROM checkout_log) o JOIN d ON o.i.category_id = d.category_id),
h AS (SELECT DISTINCT store_id, order_id, category_name FROM l),
s AS (SELECT store_id, category_name, count(*) AS n FROM h GROUP BY ALL),
t AS (SELECT store_id, count(DISTINCT order_id) AS n FROM h GROUP BY ALL),
b AS (SELECT x.store_id, x.category_name AS category_a, y.category_name AS category_b, count(*) AS n
      FROM h x JOIN h y ON x.store_id = y.store_id AND x.order_id = y.order_id AND x.category_name < y.category_name GROUP BY ALL)
SELECT b.store_id, b.category_a, b.category_b, b.n AS orders_both, sa.n AS orders_a, sb.n AS orders_b,
       b.n * t.n / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM b JOIN s sa ON sa.store_id = b.store_id AND sa.category_name = b.category_a
JOIN s sb ON sb.store_id = b.store_id AND sb.category_name = b.category_b JOIN t ON t.store_id = b.store_id

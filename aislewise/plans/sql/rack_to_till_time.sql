-- Order lines that follow a ping at their category's rack that day, and the mean time between.
WITH d AS (SELECT c.rack_id, CAST(c.category_id AS VARCHAR) AS category_id, c.category_name FROM categories c JOIN racks r ON c.rack_id = r.rack_id),
l AS (SELECT o.store_id, o.order_id, o.user_id, o.ts, d.category_id, d.category_name, d.rack_id
      FROM (SELECT store_id, order_id, user_id, ts, UNNEST(items) AS i FROM checkout_log) o JOIN d ON o.i.category_id = d.category_id),
n AS (SELECT row_number() OVER () AS line, * FROM l),
t AS (SELECT n.line, max(p.ts) AS pinged FROM n JOIN ping_log p
      ON p.user_id = n.user_id AND p.store_id = n.store_id AND p.rack_id = n.rack_id
         AND CAST(p.ts AS DATE) = CAST(n.ts AS DATE) AND p.ts <= n.ts GROUP BY n.line)
SELECT n.store_id, n.category_id, n.category_name, count(*) AS lines, count(t.pinged) AS traced_lines,
       avg(epoch_us(n.ts) - epoch_us(t.pinged)) / 1e6 AS avg_lead_s
FROM n LEFT JOIN t ON n.line = t.line GROUP BY ALL

-- Ids of the logs that no dimension row has, and the known id that differs in spaces or case only.
WITH d AS (SELECT c.rack_id, CAST(c.category_id AS VARCHAR) AS category_id, c.category_name FROM categories c JOIN racks r ON c.rack_id = r.rack_id),
known AS (SELECT 'rack' AS kind, rack_id AS id FROM racks UNION SELECT 'category', category_id FROM d),
e AS (SELECT 'rack' AS kind, store_id, rack_id AS id, ts, NULL AS amount FROM ping_log
      UNION ALL SELECT 'category', store_id, i.category_id, ts, coalesce(i.unit_price * i.quantity, 0)
      FROM (SELECT store_id, ts, UNNEST(items) AS i FROM checkout_log)),
u AS (SELECT kind, store_id, id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
      FROM e WHERE id IS NOT NULL AND (kind, id) NOT IN (SELECT (kind, id) FROM known) GROUP BY ALL),
p AS (SELECT kind, translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain, min(id) AS suggestion
      FROM known GROUP BY ALL)
SELECT u.*, p.suggestion FROM u LEFT JOIN p
  ON p.kind = u.kind AND p.plain = translate(trim(u.id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')

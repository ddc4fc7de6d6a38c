-- Shoppers seen, interested (at a category rack), converted and failed per store and period.
WITH dim AS (SELECT c.rack_id, r.store_id, c.category_id, c.category_name FROM categories c JOIN racks r ON c.rack_id = r.rack_id),
g AS (SELECT grain FROM (VALUES ('day'), ('month'), ('year')) t(grain)),
p AS (SELECT store_id, CAST(timezone('UTC', ts) AS DATE) AS dt, user_id,
             coalesce(rack_id IN (SELECT rack_id FROM dim), false) AS at_cat FROM ping_log),
pu AS (SELECT p.store_id, g.grain, CAST(CASE g.grain WHEN 'day' THEN p.dt WHEN 'month' THEN date_trunc('month', p.dt) ELSE date_trunc('year', p.dt) END AS DATE) AS st, p.user_id, bool_or(p.at_cat) AS interested
       FROM p CROSS JOIN g WHERE p.user_id IS NOT NULL GROUP BY ALL),
c AS (SELECT store_id, CAST(timezone('UTC', ts) AS DATE) AS dt, user_id FROM checkout_log WHERE user_id IS NOT NULL),
cu AS (SELECT DISTINCT c.store_id, g.grain, CAST(CASE g.grain WHEN 'day' THEN c.dt WHEN 'month' THEN date_trunc('month', c.dt) ELSE date_trunc('year', c.dt) END AS DATE) AS st, c.user_id FROM c CROSS JOIN g),
per AS (SELECT DISTINCT p.store_id, g.grain, CAST(CASE g.grain WHEN 'day' THEN p.dt WHEN 'month' THEN date_trunc('month', p.dt) ELSE date_trunc('year', p.dt) END AS DATE) AS st FROM p CROSS JOIN g),
agg AS (SELECT pu.store_id, pu.grain, pu.st, count(*) AS total, count(*) FILTER (WHERE pu.interested) AS interested,
               count(*) FILTER (WHERE pu.interested AND cu.user_id IS NOT NULL) AS converted
        FROM pu LEFT JOIN cu ON pu.store_id = cu.store_id AND pu.grain = cu.grain AND pu.st = cu.st AND pu.user_id = cu.user_id
        GROUP BY ALL),
f AS (SELECT per.store_id, per.grain, per.st, coalesce(agg.total, 0) AS total, coalesce(agg.interested, 0) AS interested,
             coalesce(agg.converted, 0) AS converted
      FROM per LEFT JOIN agg ON per.store_id = agg.store_id AND per.grain = agg.grain AND per.st = agg.st)
SELECT store_id, grain, CAST(year(st) AS INTEGER) AS year, CAST(CASE WHEN grain <> 'year' THEN month(st) END AS INTEGER) AS month, CAST(CASE WHEN grain = 'day' THEN day(st) END AS INTEGER) AS day, total, interested, converted, interested - converted AS failed FROM f

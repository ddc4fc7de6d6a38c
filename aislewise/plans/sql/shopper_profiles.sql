-- Activity, spending, favourites and allergy of every shopper in the logs.
WITH d AS (SELECT c.rack_id, CAST(c.category_id AS VARCHAR) AS category_id, c.category_name FROM categories c JOIN racks r ON c.rack_id = r.rack_id),
l AS (SELECT user_id, i.product_id, i.category_id, i.unit_price * i.quantity AS amount
      FROM (SELECT user_id, UNNEST(items) AS i FROM checkout_log WHERE user_id IS NOT NULL)),
b AS (SELECT user_id, ts FROM ping_log UNION ALL SELECT user_id, ts FROM checkout_log),
u AS (SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts FROM b WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (SELECT user_id, store_id, count(DISTINCT CAST(ts AS DATE)) AS n FROM ping_log GROUP BY ALL),
v AS (SELECT user_id, sum(n) AS n, arg_min(store_id, (-n, store_id)) AS store FROM s GROUP BY user_id),
c AS (SELECT user_id, count(*) AS n FROM checkout_log GROUP BY user_id),
r AS (SELECT user_id, sum(amount) AS revenue, count(*) FILTER (product_id IN (SELECT product_id FROM indicators)) AS signs
      FROM l GROUP BY user_id),
k AS (SELECT l.user_id, d.category_name, count(*) AS n FROM l JOIN d ON l.category_id = d.category_id GROUP BY ALL),
f AS (SELECT user_id, arg_min(category_name, (-n, category_name)) AS name FROM k GROUP BY user_id)
SELECT u.user_id, u.first_ts, u.last_ts, CAST(coalesce(v.n, 0) AS BIGINT) AS visit_days, coalesce(c.n, 0) AS checkouts,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(38,2)) AS revenue, v.store AS favourite_store, f.name AS favourite_category,
       coalesce(r.signs > 1, false) AS allergic
FROM u LEFT JOIN v USING (user_id) LEFT JOIN c USING (user_id) LEFT JOIN r USING (user_id) LEFT JOIN f USING (user_id)

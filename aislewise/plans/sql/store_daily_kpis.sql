-- Daily footfall, distinct visitors, checkouts and gross revenue per store.
WITH p AS (
  SELECT store_id, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS footfall,
         count(DISTINCT user_id) AS visitors
  FROM ping_log GROUP BY ALL
), o AS (
  SELECT c.store_id, CAST(timezone('UTC', c.ts) AS DATE) AS date, c.order_id,
         (SELECT coalesce(sum(coalesce(x.unit_price * x.quantity, 0)), 0) FROM (SELECT UNNEST(c.items) AS x)) AS amount
  FROM checkout_log c
), k AS (
  SELECT store_id, date, count(*) AS checkouts, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue FROM o GROUP BY ALL
)
SELECT coalesce(p.store_id, k.store_id) AS store_id, coalesce(p.date, k.date) AS date,
       coalesce(footfall, 0) AS footfall, coalesce(visitors, 0) AS visitors,
       coalesce(checkouts, 0) AS checkouts, coalesce(revenue, CAST(0 AS DECIMAL(38,2))) AS revenue
FROM p FULL OUTER JOIN k ON p.store_id = k.store_id AND p.date = k.date

-- Order lines with a user per store and item category on 2024-03-15 (UTC).
WITH lines AS (SELECT order_id, user_id, org_id, store_id, timezone('UTC', ts) AS ts, i.order_item_id AS order_item_id, i.product_id AS product_id, i.category_id AS category_id, i.quantity AS quantity, i.unit_price AS unit_price, i.discount AS discount, timezone('UTC', i.item_ts) AS item_ts FROM (SELECT order_id, user_id, org_id, store_id, ts, UNNEST(items) AS i FROM checkout_log))
SELECT org_id, store_id, category_id, count(user_id) AS n
FROM lines WHERE CAST(ts AS DATE) = DATE '2024-03-15' GROUP BY ALL

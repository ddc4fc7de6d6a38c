-- Lines with a quantity per product and UTC order date.
WITH lines AS (SELECT order_id, user_id, org_id, store_id, timezone('UTC', ts) AS ts, i.order_item_id AS order_item_id, i.product_id AS product_id, i.category_id AS category_id, i.quantity AS quantity, i.unit_price AS unit_price, i.discount AS discount, timezone('UTC', i.item_ts) AS item_ts FROM (SELECT order_id, user_id, org_id, store_id, ts, UNNEST(items) AS i FROM checkout_log))
SELECT CAST(ts AS DATE) AS date, product_id, count(quantity) AS n
FROM lines WHERE product_id IS NOT NULL GROUP BY ALL

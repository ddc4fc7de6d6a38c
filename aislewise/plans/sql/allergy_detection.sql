-- Indicator lines per shopper with the verdict label.
WITH lines AS (SELECT order_id, user_id, org_id, store_id, timezone('UTC', ts) AS ts, i.order_item_id AS order_item_id, i.product_id AS product_id, i.category_id AS category_id, i.quantity AS quantity, i.unit_price AS unit_price, i.discount AS discount, timezone('UTC', i.item_ts) AS item_ts FROM (SELECT order_id, user_id, org_id, store_id, ts, UNNEST(items) AS i FROM checkout_log))
SELECT user_id, count(*) AS purchased_count, CASE WHEN count(*) > 1 THEN 'allergy detected' ELSE 'no allergy detected uptil now' END AS allergy FROM lines WHERE product_id IN (SELECT product_id FROM indicators) AND user_id IS NOT NULL GROUP BY user_id

-- When each flagged shopper's allergy showed, and the listed allergens bought afterwards.
WITH l AS (SELECT user_id, ts, i.product_id FROM (SELECT user_id, ts, UNNEST(items) AS i FROM checkout_log) WHERE user_id IS NOT NULL),
d AS (SELECT user_id, ts AS detected_at FROM (
        SELECT user_id, ts, row_number() OVER (PARTITION BY user_id ORDER BY ts) AS turn
        FROM l WHERE product_id IN (SELECT product_id FROM indicators)) WHERE turn = 2),
a AS (SELECT * FROM l WHERE product_id IN (SELECT product_id FROM allergens))
SELECT d.user_id, d.detected_at, count(a.ts) AS allergen_lines, count(DISTINCT a.product_id) AS products, max(a.ts) AS last_ts
FROM d LEFT JOIN a ON a.user_id = d.user_id AND a.ts > d.detected_at GROUP BY ALL

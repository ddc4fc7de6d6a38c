-- One alert per distinct shopper and listed allergen product in the cart lines.
WITH s AS (
  SELECT string_split(value, ',') AS f FROM cart_lines
), p AS (
  SELECT DISTINCT trim(f[1]) AS user_id, trim(f[2]) AS product_id FROM s WHERE len(f) >= 2
)
SELECT sha256('{"u":' || to_json(user_id) || ',"p":' || to_json(product_id) || '}') AS alert_id,
       user_id, product_id, user_id || ',Allergen,' || product_id AS message
FROM p
WHERE user_id <> '' AND product_id <> '' AND product_id IN (SELECT product_id FROM allergens)

-- Cart lines split at commas into four text columns by position; only the product id trimmed.
WITH s AS (SELECT line_no, string_split(value, ',') AS f FROM cart_lines)
SELECT line_no, f[1] AS user_id, trim(f[2]) AS product_id, f[3] AS product_name, f[4] AS category_id FROM s

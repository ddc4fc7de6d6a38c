-- Checkouts whose invoice amount or quantity disagrees with the net total or units of their lines.
WITH o AS (
  SELECT order_id, store_id, timezone('UTC', ts) AS ts, invoice_amount, invoice_quantity,
         CASE WHEN len(items) > 0
                   AND len(list_filter(items, lambda x: x.unit_price IS NULL OR x.quantity IS NULL)) = 0
              THEN CAST(list_sum(list_transform(items, lambda x: x.unit_price * x.quantity - coalesce(x.discount, 0)))
                        AS DECIMAL(38,2)) END AS lines_amount,
         CASE WHEN len(items) > 0 AND len(list_filter(items, lambda x: x.quantity IS NULL)) = 0
              THEN CAST(list_sum(list_transform(items, lambda x: x.quantity)) AS BIGINT) END AS lines_quantity
  FROM checkout_log
)
SELECT order_id, store_id, ts, invoice_amount, lines_amount, invoice_quantity, lines_quantity
FROM o WHERE invoice_amount <> lines_amount OR invoice_quantity <> lines_quantity

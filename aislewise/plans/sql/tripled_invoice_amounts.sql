-- Each checkout's invoice amount times three.
SELECT order_id, CAST(invoice_amount * 3 AS DECIMAL(29,2)) AS invoice_amount_x3 FROM checkout_log

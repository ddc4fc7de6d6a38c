-- Largest and smallest invoice amount per store.
SELECT store_id, max(invoice_amount) AS max_invoice, min(invoice_amount) AS min_invoice
FROM checkout_log GROUP BY store_id

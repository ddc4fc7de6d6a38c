-- Checkouts with a store per shopper and organisation.
SELECT user_id, org_id, count(store_id) AS n FROM checkout_log WHERE user_id IS NOT NULL GROUP BY ALL

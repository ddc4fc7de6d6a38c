-- Shoppers first seen in a month who come back in each later month.
WITH m AS (SELECT DISTINCT store_id, user_id, CAST(date_trunc('month', ts) AS DATE) AS month FROM ping_log WHERE user_id IS NOT NULL),
f AS (SELECT *, min(month) OVER (PARTITION BY store_id, user_id) AS cohort_month FROM m),
size AS (SELECT store_id, cohort_month, count(DISTINCT user_id) AS n FROM f GROUP BY ALL)
SELECT f.store_id, f.cohort_month, CAST(date_diff('month', f.cohort_month, f.month) AS INTEGER) AS months_later,
       count(*) AS shoppers, 100.0 * count(*) / any_value(size.n) AS retained_pct
FROM f JOIN size ON f.store_id = size.store_id AND f.cohort_month = size.cohort_month GROUP BY 1, 2, 3

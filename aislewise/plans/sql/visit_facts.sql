-- One visit fact per stored ping.
SELECT org_id, store_id, CAST(year(timezone('UTC', ts)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', ts)) AS INTEGER) AS month, CAST(day(timezone('UTC', ts)) AS INTEGER) AS day,
       timezone('UTC', ts) AS ts, user_id, 1 AS visit_count
FROM ping_log

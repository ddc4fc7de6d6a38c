-- Legacy calendar values of every distinct ping time.
WITH t AS (SELECT DISTINCT timezone('UTC', ts) AS ts FROM ping_log)
SELECT ts, CAST(day(ts) AS INTEGER) AS day, CAST(month(ts) - 1 AS INTEGER) AS month,
       CAST(year(ts) - 1900 AS INTEGER) AS year,
       CAST(CASE month(ts) WHEN 4 THEN 4 WHEN 7 THEN 4 ELSE quarter(ts) END AS INTEGER) AS quarter,
       CAST(floor((day(ts) + dayofweek(date_trunc('month', ts)) + 1 - 2) / 7) + 1 AS INTEGER) AS week_of_month
FROM t

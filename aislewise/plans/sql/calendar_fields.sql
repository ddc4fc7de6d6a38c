-- Calendar fields of every distinct ping time (Sunday-start weeks of month).
WITH t AS (SELECT DISTINCT timezone('UTC', ts) AS ts FROM ping_log)
SELECT ts, CAST(day(ts) AS INTEGER) AS day, CAST(month(ts) AS INTEGER) AS month,
       CAST(year(ts) AS INTEGER) AS year, CAST(quarter(ts) AS INTEGER) AS quarter,
       CAST(floor((day(ts) + dayofweek(date_trunc('month', ts)) + 1 - 2) / 7) + 1 AS INTEGER) AS week_of_month,
       ts + INTERVAL 24 HOUR AS ts_plus_24h
FROM t

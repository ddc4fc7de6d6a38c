-- Pings per store and rack for the day, week-of-month, month and quarter grains.
WITH d AS (
  SELECT org_id, store_id, rack_id, CAST(timezone('UTC', ts) AS DATE) AS dt FROM ping_log WHERE rack_id IS NOT NULL
), c AS (
  SELECT org_id, store_id, rack_id, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month,
         CAST(day(dt) AS INTEGER) AS day,
         CAST(floor((day(dt) + dayofweek(date_trunc('month', dt)) + 1 - 2) / 7) + 1 AS INTEGER) AS week,
         CAST(quarter(dt) AS INTEGER) AS quarter
  FROM d
)
SELECT org_id, store_id, rack_id, 'day' AS grain, year, month, day, CAST(NULL AS INTEGER) AS week, CAST(NULL AS INTEGER) AS quarter, count(*) AS footfall FROM c GROUP BY ALL
UNION ALL
SELECT org_id, store_id, rack_id, 'week', year, month, NULL, week, NULL, count(*) FROM c GROUP BY ALL
UNION ALL
SELECT org_id, store_id, rack_id, 'month', year, month, NULL, NULL, NULL, count(*) FROM c GROUP BY ALL
UNION ALL
SELECT org_id, store_id, rack_id, 'quarter', year, NULL, NULL, NULL, quarter, count(*) FROM c GROUP BY ALL

-- Parsed beacon lines tagged with day, month, quarter and the time 24 hours later.
WITH s AS (
  SELECT line_no, string_split(value, ',') AS f FROM beacon_lines
), t AS (
  SELECT line_no, trim(f[1]) AS user_id, trim(f[2]) AS rack_id, trim(f[3]) AS tm FROM s WHERE len(f) >= 3
), p AS (
  SELECT line_no, user_id, rack_id,
         CAST(substr(tm, 1, 4) AS BIGINT) AS y, CAST(substr(tm, 6, 2) AS BIGINT) AS mo,
         CAST(substr(tm, 9, 2) AS BIGINT) AS d, CAST(substr(tm, 12, 2) AS BIGINT) AS h,
         CAST(substr(tm, 15, 2) AS BIGINT) AS mi, CAST(substr(tm, 18, 2) AS BIGINT) AS se
  FROM t WHERE regexp_full_match(tm, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND user_id <> '' AND rack_id <> ''
), b AS (
  SELECT line_no, user_id, rack_id,
         make_timestamp(y + CAST(floor((mo - 1) / 12) AS BIGINT), CAST(((mo - 1) % 12 + 12) % 12 + 1 AS BIGINT), 1, 0, 0, 0)
           + to_seconds((d - 1) * 86400 + h * 3600 + mi * 60 + se) AS ts
  FROM p
)
SELECT line_no, user_id, rack_id, ts, CAST(day(ts) AS INTEGER) AS day, CAST(month(ts) AS INTEGER) AS month,
       CAST(quarter(ts) AS INTEGER) AS quarter, ts + INTERVAL 24 HOUR AS ts_plus_24h
FROM b

-- First and last checkout per shopper, with the span in calendar days and seconds.
SELECT user_id, timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts,
       CAST(CAST(timezone('UTC', max(ts)) AS DATE) - CAST(timezone('UTC', min(ts)) AS DATE) AS INTEGER) AS days,
       CAST(floor(epoch(max(ts))) - floor(epoch(min(ts))) AS BIGINT) AS seconds
FROM checkout_log WHERE user_id IS NOT NULL GROUP BY user_id

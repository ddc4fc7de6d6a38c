-- First and last ping per shopper and the span in milliseconds.
SELECT user_id, timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts,
       epoch_ms(max(ts)) - epoch_ms(min(ts)) AS dwell_ms
FROM ping_log WHERE user_id IS NOT NULL GROUP BY user_id

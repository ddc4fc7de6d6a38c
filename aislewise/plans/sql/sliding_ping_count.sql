-- Pings per 3-second window starting at every even epoch second.
WITH t AS (SELECT epoch(ts) AS x, floor(epoch(ts) / 2) * 2 AS e FROM ping_log),
w AS (SELECT e AS s FROM t UNION ALL SELECT e - 2 FROM t WHERE x - e < 1)
SELECT timezone('UTC', to_timestamp(s)) AS window_start, timezone('UTC', to_timestamp(s + 3)) AS window_end,
       count(*) AS n
FROM w GROUP BY s

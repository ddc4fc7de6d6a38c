-- Runs of a week or more of a store's open days on which a rack was not heard.
WITH o AS (SELECT store_id, CAST(ts AS DATE) AS date, count(*) AS n FROM ping_log GROUP BY ALL),
h AS (SELECT DISTINCT store_id, rack_id, CAST(ts AS DATE) AS date FROM ping_log),
g AS (SELECT r.rack_id, r.store_id, o.date, o.n, h.rack_id IS NOT NULL AS heard,
             max(o.date) OVER (PARTITION BY r.store_id) AS final
      FROM racks r JOIN o ON r.store_id = o.store_id
      LEFT JOIN h ON h.store_id = r.store_id AND h.rack_id = r.rack_id AND h.date = o.date),
s AS (SELECT *, sum(CAST(heard AS INTEGER)) OVER (PARTITION BY rack_id, store_id ORDER BY date) AS part FROM g)
SELECT rack_id, store_id, min(date) AS first_day, max(date) AS last_day, count(*) AS open_days,
       CAST(sum(n) AS BIGINT) AS store_pings, max(date) = any_value(final) AS ongoing
FROM s WHERE NOT heard GROUP BY rack_id, store_id, part HAVING count(*) >= 7

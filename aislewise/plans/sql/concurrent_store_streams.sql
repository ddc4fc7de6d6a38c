-- Location and checkout lines per store of the feed.
WITH b0 AS (
  SELECT seq, value,
         coalesce(try(json_type(value)) = 'OBJECT', false) AS is_obj,
         try(json_extract_string(value, '$.eventType')) AS tag
  FROM store_events
), b1 AS (
  SELECT *,
         CASE WHEN NOT is_obj THEN NULL
              WHEN tag IN ('LocationEvent', '0') THEN 'location'
              WHEN tag IN ('CheckOutEvent', '3') THEN 'checkout' END AS kind,
         CASE WHEN NOT is_obj THEN NULL
              WHEN tag IN ('LocationEvent', 'CheckOutEvent') AND json_extract(value, '$.event') IS NOT NULL THEN 'v2'
              WHEN tag IN ('LocationEvent', 'CheckOutEvent') AND json_extract(value, '$.Event') IS NOT NULL THEN 'v1'
              WHEN tag IN ('0', '3') THEN 'flat' END AS fmt
  FROM b0
), b2 AS (
  SELECT *,
         CASE WHEN fmt = 'v2' THEN json_extract_string(value, '$.event.eventId') END AS p_event_id,
         CASE fmt WHEN 'v2' THEN json_extract_string(value, '$.event.userId') WHEN 'v1' THEN json_extract_string(value, '$.Event.userId') WHEN 'flat' THEN json_extract_string(value, '$.customerId') END AS p_user_id,
         CASE fmt WHEN 'v2' THEN json_extract_string(value, '$.event.orgId') WHEN 'v1' THEN json_extract_string(value, '$.Event.orgId') WHEN 'flat' THEN json_extract_string(value, '$.orgId') END AS p_org_id,
         CASE fmt WHEN 'v2' THEN json_extract_string(value, '$.event.storeId') WHEN 'v1' THEN json_extract_string(value, '$.Event.storeId') WHEN 'flat' THEN json_extract_string(value, '$.storeId') END AS p_store_id,
         CASE fmt WHEN 'v2' THEN json_extract_string(value, '$.event.rackId') WHEN 'v1' THEN json_extract_string(value, '$.Event.rackId') WHEN 'flat' THEN json_extract_string(value, '$.rackId') END AS p_rack_id,
         CASE WHEN fmt = 'v2' THEN json_extract_string(value, '$.event.locEventType') END AS p_loc_event_type,
         CASE fmt WHEN 'v2' THEN json_extract_string(value, '$.event.createdStamp') WHEN 'v1' THEN json_extract_string(value, '$.Event.time') WHEN 'flat' THEN json_extract_string(value, '$.createdStamp') END AS p_time,
         CASE fmt WHEN 'v2' THEN json_extract_string(value, '$.event.storeId') WHEN 'v1' THEN json_extract_string(value, '$.Event.storeId') WHEN 'flat' THEN json_extract_string(value, '$.storeid') END AS c_store_id,
         CASE fmt WHEN 'v2' THEN json_extract_string(value, '$.event.orderId') WHEN 'v1' THEN json_extract_string(value, '$.Event.orderId') WHEN 'flat' THEN json_extract_string(value, '$.orderId') END AS c_order_id,
         CASE fmt WHEN 'v2' THEN json_extract_string(value, '$.event.createdStamp') WHEN 'v1' THEN json_extract_string(value, '$.Event.checkOutTime') WHEN 'flat' THEN json_extract_string(value, '$.createdStamp') END AS c_time,
         CASE fmt WHEN 'v2' THEN json_extract(value, '$.event.orderItems') WHEN 'v1' THEN json_extract(value, '$.Event.cart') WHEN 'flat' THEN json_extract(value, '$.orderItems') END AS c_items_json,
         CASE fmt WHEN 'v2' THEN '$.unitPrice' WHEN 'v1' THEN '$.price' ELSE '$.amount' END AS price_path
  FROM b1 WHERE is_obj
), b3 AS (
  SELECT *, CASE WHEN regexp_full_match(p_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(p_time, '%Y-%m-%d %H:%M:%S') END AS p_ts, CASE WHEN regexp_full_match(c_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(c_time, '%Y-%m-%d %H:%M:%S') END AS c_ts,
         coalesce(json_type(c_items_json) = 'ARRAY', false) AS has_items
  FROM b2
), routed AS (
  SELECT b0.seq, b0.value,
         CASE WHEN b3.kind = 'location' AND b3.fmt IS NOT NULL AND b3.p_user_id IS NOT NULL AND b3.p_org_id IS NOT NULL
                   AND b3.p_store_id IS NOT NULL AND b3.p_rack_id IS NOT NULL AND b3.p_ts IS NOT NULL THEN 'location'
              WHEN b3.kind = 'checkout' AND b3.fmt IS NOT NULL AND b3.p_user_id IS NOT NULL AND b3.p_org_id IS NOT NULL
                   AND b3.c_store_id IS NOT NULL AND b3.has_items AND b3.c_ts IS NOT NULL THEN 'checkout'
              ELSE 'reject' END AS route,
         b3.fmt, b3.kind, coalesce(b0.is_obj, false) AS is_obj
  FROM b0 LEFT JOIN b3 ON b0.seq = b3.seq
),
p AS (SELECT store_id, count(*) AS pings FROM (SELECT b3.seq, b3.p_event_id AS event_id, b3.p_user_id AS user_id, b3.p_org_id AS org_id,
       b3.p_store_id AS store_id, b3.p_rack_id AS rack_id, b3.p_loc_event_type AS loc_event_type,
       b3.p_ts AS ts, b3.fmt AS wire_format
FROM b3 JOIN routed r ON b3.seq = r.seq WHERE r.route = 'location') GROUP BY ALL),
c AS (SELECT store_id, count(*) AS checkouts FROM (SELECT b3.seq, b3.p_user_id AS user_id, b3.p_org_id AS org_id, b3.c_store_id AS store_id,
       b3.c_order_id AS order_id, b3.c_ts AS ts,
       CASE WHEN b3.fmt = 'v2' THEN TRY_CAST(json_extract_string(b3.value, '$.event.invoiceAmount') AS DECIMAL(18,2)) END AS invoice_amount,
       CASE WHEN b3.fmt = 'v2' THEN TRY_CAST(json_extract_string(b3.value, '$.event.invoiceQuantity') AS INTEGER) END AS invoice_quantity,
       list_transform(json_extract(b3.c_items_json, '$[*]'), lambda x: struct_pack(order_item_id := json_extract_string(x, '$.orderItemId'), product_id := json_extract_string(x, '$.productId'), category_id := json_extract_string(x, '$.categoryId'), quantity := TRY_CAST(json_extract_string(x, '$.quantity') AS INTEGER), unit_price := TRY_CAST(json_extract_string(x, price_path) AS DECIMAL(18,2)), discount := TRY_CAST(json_extract_string(x, '$.discountApplied') AS DECIMAL(18,2)), item_ts := CASE WHEN regexp_full_match(json_extract_string(x, '$.createdStamp'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(json_extract_string(x, '$.createdStamp'), '%Y-%m-%d %H:%M:%S') END)) AS items,
       b3.fmt AS wire_format
FROM b3 JOIN routed r ON b3.seq = r.seq WHERE r.route = 'checkout') GROUP BY ALL)
SELECT coalesce(p.store_id, c.store_id) AS store_id, coalesce(pings, 0) AS pings, coalesce(checkouts, 0) AS checkouts
FROM p FULL OUTER JOIN c ON p.store_id = c.store_id

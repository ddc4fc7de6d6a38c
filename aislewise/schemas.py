"""Canonical table schemas.

Every decoder, whatever the wire format, produces these shapes.  Money is
``decimal(18,2)`` so that sums are exact and independent of order.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ITEM = T.StructType([
    T.StructField("order_item_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount", MONEY),
    T.StructField("item_ts", T.TimestampType()),
])

PINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("org_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("rack_id", T.StringType()),
    T.StructField("loc_event_type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("wire_format", T.StringType()),
])

CHECKOUTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("org_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("invoice_amount", MONEY),
    T.StructField("invoice_quantity", T.IntegerType()),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("wire_format", T.StringType()),
])

REJECTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Column order of the stored ping log.
PING_LOG_COLUMNS = ["event_id", "user_id", "org_id", "store_id", "rack_id",
                    "loc_event_type", "ts", "recorded_at", "wire_format"]

ORDER_LINE_COLUMNS = ["order_id", "user_id", "org_id", "store_id", "ts",
                      "order_item_id", "product_id", "category_id", "quantity",
                      "unit_price", "discount", "item_ts"]

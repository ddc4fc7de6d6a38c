"""Decoders against an exact round trip: stored rows rendered to each wire
format with Spark and decoded back; the lenient clock against Python's
date arithmetic."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislewise.functions.parse import lenient_timestamp
from aislewise.operators import decode

TIME = "yyyy-MM-dd HH:mm:ss"


def stamp(c):
    return F.date_format(c, TIME)


def test_pings_round_trip_in_every_format(spark, small_dir):
    pings = (spark.read.parquet(os.path.join(small_dir, "ping_log.parquet"))
             .where("user_id IS NOT NULL AND org_id IS NOT NULL AND rack_id IS NOT NULL")
             .withColumn("seq", F.monotonically_increasing_id())
             .select("seq", "event_id", "user_id", "org_id", "store_id", "rack_id",
                     "loc_event_type", F.date_trunc("second", "ts").alias("ts")))
    v2 = pings.select("seq", F.to_json(F.struct(
        F.lit("LocationEvent").alias("eventType"),
        F.struct(F.col("event_id").alias("eventId"), F.col("user_id").alias("userId"),
                 F.col("org_id").alias("orgId"), F.col("store_id").alias("storeId"),
                 F.col("rack_id").alias("rackId"), F.col("loc_event_type").alias("locEventType"),
                 stamp("ts").alias("createdStamp")).alias("event"))).alias("value"))
    v1 = pings.select((F.col("seq") + 1_000_000).alias("seq"), F.to_json(F.struct(
        F.lit("LocationEvent").alias("eventType"),
        F.struct(F.col("user_id").alias("userId"), F.col("org_id").alias("orgId"),
                 F.col("store_id").alias("storeId"), F.col("rack_id").alias("rackId"),
                 stamp("ts").alias("time")).alias("Event"))).alias("value"))
    flat = pings.select((F.col("seq") + 2_000_000).alias("seq"), F.to_json(F.struct(
        F.col("org_id").alias("orgId"), F.col("store_id").alias("storeId"),
        F.col("user_id").alias("customerId"), F.col("rack_id").alias("rackId"),
        F.lit(0).alias("eventType"), stamp("ts").alias("createdStamp"))).alias("value"))
    decoded = decode.decode_pings(v2.unionByName(v1).unionByName(flat))
    assert decoded.count() == 3 * pings.count()
    back = decoded.where(F.col("seq") < 1_000_000).drop("wire_format")
    assert back.exceptAll(pings).count() == 0 and pings.exceptAll(back).count() == 0
    short = pings.select((F.col("seq") + 1_000_000).alias("seq"), "user_id", "org_id", "store_id",
                         "rack_id", "ts")
    got_v1 = decoded.where(F.col("wire_format") == "v1").select(*short.columns)
    assert got_v1.exceptAll(short).count() == 0


def test_checkouts_round_trip(spark, small_dir):
    checkouts = (spark.read.parquet(os.path.join(small_dir, "checkout_log.parquet"))
                 .where("user_id IS NOT NULL AND items IS NOT NULL")
                 .withColumn("seq", F.monotonically_increasing_id())
                 .withColumn("ts", F.date_trunc("second", "ts")))

    def item(e):
        return F.struct(
            e["order_item_id"].alias("orderItemId"), e["product_id"].alias("productId"),
            e["category_id"].alias("categoryId"), e["quantity"].alias("quantity"),
            e["unit_price"].alias("unitPrice"), e["discount"].alias("discountApplied"),
            stamp(e["item_ts"]).alias("createdStamp"))

    lines = checkouts.select("seq", F.to_json(F.struct(
        F.lit("CheckOutEvent").alias("eventType"),
        F.struct(F.col("user_id").alias("userId"), F.col("org_id").alias("orgId"),
                 F.col("store_id").alias("storeId"), F.col("order_id").alias("orderId"),
                 F.transform("items", item).alias("orderItems"),
                 F.col("invoice_amount").alias("invoiceAmount"),
                 F.col("invoice_quantity").alias("invoiceQuantity"),
                 stamp("ts").alias("createdStamp")).alias("event"))).alias("value"))
    decoded = decode.decode_checkouts(lines)
    truncated_items = F.transform("items", lambda e: e.withField(
        "item_ts", F.date_trunc("second", e["item_ts"])))
    want = checkouts.select("seq", "user_id", "org_id", "store_id", "order_id", "ts",
                            "invoice_amount", "invoice_quantity", truncated_items.alias("items"))
    got = decoded.drop("wire_format")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


fields = st.tuples(st.integers(1971, 2090), st.integers(0, 13), st.integers(0, 35),
                   st.integers(0, 25), st.integers(0, 61), st.integers(0, 61))


@settings(max_examples=3, deadline=None)
@given(st.lists(fields, min_size=50, max_size=200))
def test_lenient_clock_matches_calendar_arithmetic(spark, rows):
    texts = [f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}" for y, mo, d, h, mi, s in rows]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "v string")
           .select(lenient_timestamp("v")).collect()]
    for (y, mo, d, h, mi, s), g in zip(rows, got):
        months = y * 12 + mo - 1
        start = dt.datetime(months // 12, months % 12 + 1, 1)
        assert g == start + dt.timedelta(days=d - 1, hours=h, minutes=mi, seconds=s)

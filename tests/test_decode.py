"""Routing and decoding of hand-written feed lines.

Every line below is made up for the test; identifiers and amounts are
invented.
"""

import datetime as dt
from decimal import Decimal

import pytest

from aislewise.operators import decode
from aislewise.operators.history import first_receipts
from aislewise.streaming.daily_counts import daily_counts

V2_LOC = ('{"eventType":"LocationEvent","event":{"eventId":"e1","userId":"u1","orgId":"o1",'
          '"storeId":"s1","rackId":"r1","locEventType":"2","createdStamp":"2024-01-02 03:04:05"}}')
V1_LOC = ('{"eventType":"LocationEvent","Event":{"userId":"u2","orgId":"o1","storeId":"s1",'
          '"rackId":"r2","time":"2024-01-02 03:04:06"}}')
FLAT_LOC = ('{"orgId":"o1","storeId":"s2","customerId":"u3","rackId":"r3","eventType":0,'
            '"createdStamp":"2024-01-02 03:04:07"}')
FLAT_LOC_TEXT = FLAT_LOC.replace('"eventType":0', '"eventType":"0"')
V2_CHK = ('{"eventType":"CheckOutEvent","event":{"userId":"u1","orgId":"o1","storeId":"s1",'
          '"orderId":"ord1","orderItems":[{"orderItemId":611,"productId":"p1","categoryId":"12",'
          '"quantity":"4","unitPrice":17.30,"discountApplied":"0.50","createdStamp":"2024-01-02 03:05:00"},'
          '{"orderItemId":"612","productId":"p2","categoryId":13,"quantity":2,"unitPrice":"9.95"}],'
          '"invoiceAmount":"88.60","invoiceQuantity":6,"createdStamp":"2024-01-02 03:05:00"}}')
V1_CHK = ('{"eventType":"CheckOutEvent","Event":{"userId":"u2","orgId":"o1","storeId":"s1",'
          '"cart":[{"productId":"p3","quantity":"x","price":"1.25","categoryId":7}],'
          '"checkOutTime":"2024-01-02 03:06:00"}}')
FLAT_CHK = ('{"customerId":"u3","orgId":"o1","storeid":"s2","orderId":"ord3","eventType":3,'
            '"orderItems":[],"createdStamp":"2024-01-02 03:07:00"}')
PADDED = V2_LOC.replace('}}', '},"note":"' + "x" * 6000 + '"}').replace('"e1"', '"e9"')

LINES = [
    (1, V2_LOC, "location", "v2", None),
    (2, V1_LOC, "location", "v1", None),
    (3, FLAT_LOC, "location", "flat", None),
    (4, FLAT_LOC_TEXT, "location", "flat", None),
    (5, V2_CHK, "checkout", "v2", None),
    (6, V1_CHK, "checkout", "v1", None),
    (7, FLAT_CHK, "checkout", "flat", None),
    (8, PADDED, "location", "v2", None),
    (9, V2_LOC[:40], "reject", None, "malformed"),
    (10, "", "reject", None, "malformed"),
    (11, "[1, 2]", "reject", None, "malformed"),
    (12, V2_LOC.replace("LocationEvent", "BeaconHeartbeat"), "reject", None, "unknown_type"),
    (13, FLAT_LOC.replace('"eventType":0', '"eventType":5'), "reject", None, "unknown_type"),
    (14, V2_LOC.replace("createdStamp", "CreatedStamp"), "reject", None, "invalid"),
    (15, V2_LOC.replace('"userId":"u1"', '"userId":null'), "reject", None, "invalid"),
    (16, V2_LOC.replace("2024-01-02", "2024-06-31"), "reject", None, "invalid"),
    (17, V1_LOC.replace("03:04:06", "25:04:06"), "reject", None, "invalid"),
    (18, V2_CHK.replace('"orderItems"', '"items"'), "reject", None, "invalid"),
    (19, V2_LOC.replace('"event"', '"body"'), "reject", None, "invalid"),
]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame([(s, v) for s, v, *_ in LINES], "seq long, value string")


def test_routes_and_reasons(feed):
    routed = {r.seq: (r.route, r.wire_format, r.reason)
              for r in decode.classify_feed(feed).select("seq", "route", "wire_format", "reason").collect()}
    assert routed == {s: (route, fmt, reason) for s, _, route, fmt, reason in LINES}


def test_every_line_lands_exactly_once(feed):
    n = feed.count()
    pings = decode.decode_pings(feed).count()
    checkouts = decode.decode_checkouts(feed).count()
    rejects = decode.reject_lines(feed).count()
    assert pings + checkouts + rejects == n


def times_parsed(df):
    """How often the plan of ``df`` parses the JSON text of a line."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


def test_each_line_is_parsed_once(feed):
    for decoded in (decode.classify_feed(feed), decode.route_events(feed), decode.decode_pings(feed),
                    decode.decode_checkouts(feed), decode.reject_lines(feed), first_receipts(feed), daily_counts(feed)):
        assert times_parsed(decoded) == 1


def test_ping_fields(feed):
    rows = {r.seq: r for r in decode.decode_pings(feed).collect()}
    assert rows[1].event_id == "e1" and rows[1].loc_event_type == "2"
    assert rows[1].ts == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert rows[2].event_id is None and rows[2].loc_event_type is None and rows[2].user_id == "u2"
    assert rows[3].user_id == "u3" and rows[4].user_id == "u3"


def test_checkout_items(feed):
    rows = {r.seq: r for r in decode.decode_checkouts(feed).collect()}
    v2 = rows[5]
    assert v2.invoice_amount == Decimal("88.60") and v2.invoice_quantity == 6
    first, second = v2["items"]
    assert first.order_item_id == "611" and first.quantity == 4
    assert first.unit_price == Decimal("17.30") and first.discount == Decimal("0.50")
    assert first.item_ts == dt.datetime(2024, 1, 2, 3, 5)
    assert second.category_id == "13" and second.unit_price == Decimal("9.95") and second.item_ts is None
    v1 = rows[6]
    assert v1.invoice_amount is None
    (item,) = v1["items"]
    assert item.quantity is None and item.unit_price == Decimal("1.25") and item.category_id == "7"
    assert rows[7]["items"] == [] and rows[7].store_id == "s2" and rows[7].order_id == "ord3"


def test_numbers_keep_their_text(spark):
    many = "4" * 41
    lines = [V2_LOC.replace('"o1"', "1.10").replace('"s1"', many).replace('"r1"', "-1e3"),
             V2_CHK.replace('"ord1"', "1.10").replace('"s1"', many).replace('"p1"', "1e3"),
             V2_LOC.replace('"o1"', '"a \\" 5, \\\\"').replace('"u1"', "7").replace("}}", "} , \t\"n\" : [1 ,2.50]}"),
             "\t " + V2_LOC.replace("LocationEvent", "Other"),
             *[V2_LOC.replace('"o1"', bad) for bad in ("01", "1.", "1-2", "5x", "-")],
             V2_LOC.replace("}}", '},"note":"' + '\\" 3 ' * 200_000 + '"}')]
    feed = spark.createDataFrame(list(enumerate(lines)), "seq long, value string")
    pings = {r.seq: r for r in decode.decode_pings(feed).collect()}
    assert (pings[0].org_id, pings[0].store_id, pings[0].rack_id) == ("1.10", many, "-1e3")
    assert (pings[2].org_id, pings[2].user_id) == ('a " 5, \\', "7") and 9 in pings
    checkout, = decode.decode_checkouts(feed).collect()
    assert (checkout.order_id, checkout.store_id, checkout["items"][0].product_id) == ("1.10", many, "1e3")
    rejects = {r.seq: (r.reason, r.value) for r in decode.reject_lines(feed).collect()}
    assert rejects == {3: ("unknown_type", lines[3]), **{i: ("malformed", lines[i]) for i in range(4, 9)}}


def test_v1_cart_items(feed):
    rows = decode.v1_cart_items(decode.decode_checkouts(feed)).collect()
    assert [(r.seq, r.product_id, r.quantity) for r in rows] == [(6, "p3", None)]


def test_daily_counts_of_odd_v1_lines(spark):
    # Made up for the test: repeated lines, lines without text, and items without a product or quantity.
    sale = V1_CHK.replace('"productId":"p3",', "").replace("[{", '[null,{"productId":"p4","quantity":2},{"productId":"p4"},{')
    lines = [V1_LOC, V1_LOC, V2_LOC, FLAT_LOC, V2_CHK, FLAT_CHK, V1_CHK, sale, V1_CHK.replace("[{", '[],"x":[{'),
             V1_LOC.replace('"r2"', "null"), None, None, ""]
    feed = spark.createDataFrame([(1, line) for line in lines], "seq long, value string")
    day = dt.date(2024, 1, 2)
    assert sorted(map(tuple, daily_counts(feed).collect())) == [
        ("product", day, "p3", 0), ("product", day, "p4", 1), ("rack", day, "r2", 2)]


def test_beacon_lines(spark):
    lines = spark.createDataFrame([
        (1, "u1,r1,2016-11-22 23:58:20"),
        (2, "u1, r1 ,2016-11-22 23:60:20 "),
        (3, "u1,r1"),
        (4, "u1,r1,n/a"),
        (5, ""),
        (6, "u1,r1,2016-11-22 23:58:20,b12"),
        (7, ",r1,2016-11-22 23:58:20"),
    ], "line_no long, value string")
    got = {r.line_no: (r.user_id, r.rack_id, r.ts) for r in decode.beacon_pings(lines).collect()}
    assert got == {1: ("u1", "r1", dt.datetime(2016, 11, 22, 23, 58, 20)),
                   2: ("u1", "r1", dt.datetime(2016, 11, 23, 0, 0, 20)),
                   6: ("u1", "r1", dt.datetime(2016, 11, 22, 23, 58, 20))}


def test_cart_lines(spark):
    lines = spark.createDataFrame([(1, "u1, p1 ,Crème brûlée,12"), (2, ""), (3, "u2,p2"),
                                   (4, "u3,p3,chips, 6 pack,14")], "line_no long, value string")
    rows = {r.line_no: tuple(r)[1:] for r in decode.cart_table_rows(lines).collect()}
    assert rows == {1: ("u1", "p1", "Crème brûlée", "12"), 2: ("", None, None, None),
                    3: ("u2", "p2", None, None), 4: ("u3", "p3", "chips", " 6 pack")}
    pairs = {r.line_no: (r.user_id, r.product_id) for r in decode.cart_user_products(lines).collect()}
    assert pairs == {1: ("u1", "p1"), 3: ("u2", "p2"), 4: ("u3", "p3")}


def test_typed_delimited_lines(spark):
    from pyspark.sql import types as T

    # Made up for the test: deliveries with pallet count, dock and arrival day.
    lines = spark.createDataFrame([("12,dock B,2024-02-29",), ("many,dock A,2024-02-30",), ("3",),
                                   ("0,,2024-03-01,late,late",)], "value string")
    schema = T.StructType([T.StructField("pallets", T.IntegerType()), T.StructField("dock", T.StringType()),
                           T.StructField("day", T.DateType())])
    got = {(r.pallets, r.dock, r.day and r.day.isoformat())
           for r in decode.decode_delimited(lines, schema).collect()}
    assert {(12, "dock B", "2024-02-29"), (None, "dock A", None), (3, None, None)} <= got


def test_text_after_the_object_makes_a_line_malformed(spark):
    # Made up for the test: two events on one line.
    one = ('{"eventType":"LocationEvent","event":{"eventId":"e1","userId":"u","orgId":"o","storeId":"s",'
           '"rackId":"r","locEventType":"1","createdStamp":"2024-01-02 03:04:05"}}')
    feed = spark.createDataFrame([(one,), (one + one,), (one + "," + one,), (one + " x",), ("",)], "value string")
    got = [(r.route, r.reason) for r in decode.classify_feed(feed).select("route", "reason").collect()]
    assert got == [("location", None)] + [("reject", "malformed")] * 4


def test_inferred_schema_keeps_keys_that_differ_in_case(spark, small_dir):
    from aislewise.plans import feed_jobs

    df = feed_jobs.infer_event_schema(spark, small_dir)
    schema = df.select("inferred_schema").first()[0]
    assert "createdStamp" in schema and "eventType" in schema
    assert df.count() == spark.read.parquet(f"{small_dir}/store_events.parquet").count()

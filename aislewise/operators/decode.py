"""Routing and decoding of the raw store feed and delimited readings.

The feed carries JSON lines in three wire formats:

* ``v2``: ``{"eventType": "LocationEvent" | "CheckOutEvent", "event": {...}}``
* ``v1``: the same tags with the body under ``"Event"``
* ``flat``: no envelope; a top-level ``eventType`` of 0 (location) or 3
  (checkout) and the user under ``customerId``.

Each line is parsed once into a ``variant``; fields are then read by
case-sensitive paths, so a key spelt in another case counts as missing.
Numbers may arrive quoted or not; identifiers keep their JSON text, digit for
digit, and numeric fields are converted with ``try_`` casts, so one bad line never stops
a job.  A line that is neither a valid location nor a valid checkout is
routed to the rejects with a reason: ``malformed`` (not a JSON object),
``unknown_type`` (no recognised type tag) or ``invalid`` (a required field is
missing, null or mis-spelt, or the time is not a valid wire time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.parse import field, lenient_timestamp, split_fields, strict_timestamp
from aislewise.schemas import MONEY

LOCATION_TAG = "LocationEvent"
CHECKOUT_TAG = "CheckOutEvent"
FLAT_LOCATION_CODE = "0"
FLAT_CHECKOUT_CODE = "3"


#: A number outside quotes, after whatever precedes it since the last one.
BARE_NUMBER = (r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
               r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)")
JSON_SPACE = " \t\r\n"


def quote_numbers(json: Column) -> Column:
    """JSON text with every bare number in quotes, so that parsing keeps its
    text: 1.10 stays 1.10, and long identifiers keep all their digits."""
    return F.regexp_replace(json, BARE_NUMBER, '$1"$2"')


def _get(v: Column, path: str, dtype: str = "string") -> Column:
    return F.try_variant_get(v, path, dtype)


def _pick(fmt: Column, v2: Column, v1: Column, flat: Column) -> Column:
    return F.when(fmt == "v2", v2).when(fmt == "v1", v1).when(fmt == "flat", flat)


def _items(elements: Column, price_key: Column) -> Column:
    """Canonical item structs from an ``array<variant>`` of cart elements."""
    def one(e: Column) -> Column:
        price = (F.when(price_key == "unitPrice", _get(e, "$.unitPrice", "decimal(18,2)"))
                 .when(price_key == "price", _get(e, "$.price", "decimal(18,2)"))
                 .otherwise(_get(e, "$.amount", "decimal(18,2)")))
        return F.struct(
            _get(e, "$.orderItemId").alias("order_item_id"),
            _get(e, "$.productId").alias("product_id"),
            _get(e, "$.categoryId").alias("category_id"),
            _get(e, "$.quantity", "int").alias("quantity"),
            price.cast(MONEY).alias("unit_price"),
            _get(e, "$.discountApplied", "decimal(18,2)").alias("discount"),
            strict_timestamp(_get(e, "$.createdStamp")).alias("item_ts"),
        )
    return F.transform(elements, one)


def classify_feed(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Every feed line with its route, wire format and decoded fields.

    Adds ``route`` (``location``, ``checkout`` or ``reject``), ``wire_format``
    (null for rejects), ``reason`` (null unless rejected) and the canonical
    ping and checkout columns (``p_*`` and ``c_*``; meaningful only on their
    route).  Other input columns are kept.  Catalyst prunes the decoding of
    whatever the caller does not select.
    """
    raw = F.col(value_col)
    # Read as the only element of an array, so that text after the object makes the line malformed.
    whole = _get(F.try_parse_json(F.concat(F.lit("["), quote_numbers(raw), F.lit("]"))), "$", "array<variant>")
    # Each step that later ones read more than once is a column of its own, so that it is worked out once a line.
    parsed = feed.select("*", whole.alias("_whole")).select(
        "*", F.when(F.size("_whole") == 1, F.get("_whole", 0)).alias("_v")).drop("_whole")
    v = F.col("_v")
    is_object = F.ltrim(raw, F.lit(JSON_SPACE)).startswith("{") & v.isNotNull()
    tag = _get(v, "$.eventType")
    has_v2 = _get(v, "$.event", "variant").isNotNull()
    has_v1 = _get(v, "$.Event", "variant").isNotNull()
    enveloped = tag.isin(LOCATION_TAG, CHECKOUT_TAG)
    kind = (F.when(tag == LOCATION_TAG, "location").when(tag == CHECKOUT_TAG, "checkout")
            .when(tag == FLAT_LOCATION_CODE, "location").when(tag == FLAT_CHECKOUT_CODE, "checkout"))
    fmt = (F.when(enveloped & has_v2, "v2").when(enveloped & has_v1, "v1")
           .when(tag.isin(FLAT_LOCATION_CODE, FLAT_CHECKOUT_CODE), "flat"))

    staged = parsed.select("*", is_object.alias("_obj"), kind.alias("_kind"), fmt.alias("_fmt"))
    fmt = F.col("_fmt")
    body = _pick(fmt, _get(v, "$.event", "variant"), _get(v, "$.Event", "variant"), v)
    b = F.col("_body")

    p_user = _pick(fmt, _get(b, "$.userId"), _get(b, "$.userId"), _get(b, "$.customerId"))
    p_time = _pick(fmt, _get(b, "$.createdStamp"), _get(b, "$.time"), _get(b, "$.createdStamp"))
    c_store = _pick(fmt, _get(b, "$.storeId"), _get(b, "$.storeId"), _get(b, "$.storeid"))
    c_time = _pick(fmt, _get(b, "$.createdStamp"), _get(b, "$.checkOutTime"), _get(b, "$.createdStamp"))
    c_items_raw = _pick(fmt, _get(b, "$.orderItems", "array<variant>"),
                        _get(b, "$.cart", "array<variant>"), _get(b, "$.orderItems", "array<variant>"))
    staged = staged.withColumn("_body", body).withColumn("_elements", c_items_raw)
    price_key = _pick(fmt, F.lit("unitPrice"), F.lit("price"), F.lit("amount"))

    decoded = staged.select(
        "*",
        F.when(fmt == "v2", _get(b, "$.eventId")).alias("p_event_id"),
        p_user.alias("p_user_id"),
        _get(b, "$.orgId").alias("p_org_id"),
        _get(b, "$.storeId").alias("p_store_id"),
        _get(b, "$.rackId").alias("p_rack_id"),
        F.when(fmt == "v2", _get(b, "$.locEventType")).alias("p_loc_event_type"),
        strict_timestamp(p_time).alias("p_ts"),
        p_user.alias("c_user_id"),
        _get(b, "$.orgId").alias("c_org_id"),
        c_store.alias("c_store_id"),
        _get(b, "$.orderId").alias("c_order_id"),
        strict_timestamp(c_time).alias("c_ts"),
        F.when(fmt == "v2", _get(b, "$.invoiceAmount", "decimal(18,2)")).alias("c_invoice_amount"),
        F.when(fmt == "v2", _get(b, "$.invoiceQuantity", "int")).alias("c_invoice_quantity"),
        _items(F.col("_elements"), price_key).alias("c_items"),
    )
    k = F.col("_kind")
    valid_loc = ((k == "location") & F.col("_fmt").isNotNull()
                 & F.col("p_user_id").isNotNull() & F.col("p_org_id").isNotNull()
                 & F.col("p_store_id").isNotNull() & F.col("p_rack_id").isNotNull()
                 & F.col("p_ts").isNotNull())
    valid_chk = ((k == "checkout") & F.col("_fmt").isNotNull()
                 & F.col("c_user_id").isNotNull() & F.col("c_org_id").isNotNull()
                 & F.col("c_store_id").isNotNull() & F.col("_elements").isNotNull()
                 & F.col("c_ts").isNotNull())
    route = F.when(valid_loc, "location").when(valid_chk, "checkout").otherwise("reject")
    reason = (F.when(route != "reject", F.lit(None).cast("string"))
              .when(~F.col("_obj"), "malformed")
              .when(k.isNull(), "unknown_type")
              .otherwise("invalid"))
    return (decoded
            .withColumn("route", route)
            .withColumn("reason", reason)
            .withColumn("wire_format", F.when(F.col("route") != "reject", F.col("_fmt")))
            .drop("_v", "_obj", "_kind", "_fmt", "_body", "_elements"))


def route_events(feed: DataFrame) -> DataFrame:
    """``seq, route, wire_format`` for every feed line."""
    return classify_feed(feed).select("seq", "route", "wire_format")


def take_route(classified: DataFrame, route: str, columns: dict[str, str]) -> DataFrame:
    """Rows of one route from ``classify_feed`` output, as ``columns``
    (output name -> classified column).

    A plain filter on ``route`` would be pushed below the decoding
    projection, so every line would be parsed once for the filter and again
    for the output.  ``take_rows`` keeps a single parse per line.
    """
    return take_rows(classified, F.col("route") == route,
                     *[F.col(src).alias(dst) for dst, src in columns.items()])


def take_rows(classified: DataFrame, condition: Column, *columns: Column) -> DataFrame:
    """``columns`` of the rows of ``classify_feed`` output that meet
    ``condition``, as an array of one row that is null for all others."""
    return classified.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


PING_FIELDS = {"seq": "seq", "event_id": "p_event_id", "user_id": "p_user_id",
               "org_id": "p_org_id", "store_id": "p_store_id", "rack_id": "p_rack_id",
               "loc_event_type": "p_loc_event_type", "ts": "p_ts", "wire_format": "wire_format"}
CHECKOUT_FIELDS = {"seq": "seq", "user_id": "c_user_id", "org_id": "c_org_id",
                   "store_id": "c_store_id", "order_id": "c_order_id", "ts": "c_ts",
                   "invoice_amount": "c_invoice_amount",
                   "invoice_quantity": "c_invoice_quantity", "items": "c_items",
                   "wire_format": "wire_format"}
REJECT_FIELDS = {"seq": "seq", "value": "value", "reason": "reason"}


def decode_pings(feed: DataFrame) -> DataFrame:
    """Canonical location pings of every valid location line."""
    return take_route(classify_feed(feed), "location", PING_FIELDS)


def decode_checkouts(feed: DataFrame) -> DataFrame:
    """Canonical checkouts, with nested item lists, of every valid checkout line."""
    return take_route(classify_feed(feed), "checkout", CHECKOUT_FIELDS)


def reject_lines(feed: DataFrame) -> DataFrame:
    """``seq, value, reason`` of every line that is neither route."""
    return take_route(classify_feed(feed), "reject", REJECT_FIELDS)


def v1_cart_items(checkouts: DataFrame) -> DataFrame:
    """One row per cart element of v1 checkouts."""
    return (checkouts.where(F.col("wire_format") == "v1")
            .select("seq", "user_id", "org_id", "store_id", "ts", F.explode("items").alias("_i"))
            .select("seq", "user_id", "org_id", "store_id", "ts",
                    F.col("_i.product_id").alias("product_id"),
                    F.col("_i.quantity").alias("quantity")))


def decode_json_records(lines: DataFrame, schema, value_col: str = "value",
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Any JSON record type, by a caller-given schema, as typed columns.

    Unparseable lines give all-null fields rather than failing the job.
    """
    parsed = F.from_json(F.col(value_col), schema, {"mode": "PERMISSIVE"})
    return lines.select(*keep, parsed.alias("_r")).select(*keep, "_r.*")


def decode_delimited(lines: DataFrame, schema, value_col: str = "value",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Comma-separated lines as typed columns, by position.

    There is no quoting; extra fields are ignored, missing fields are null,
    and a field that does not convert to its declared type is null.
    """
    parts = split_fields(F.col(value_col))
    cols = [F.col(k) for k in keep]
    for i, f in enumerate(schema.fields, start=1):
        text = field(parts, i)
        cols.append((text if f.dataType.simpleString() == "string"
                     else F.trim(text).try_cast(f.dataType)).alias(f.name))
    return lines.select(*cols)


def beacon_pings(lines: DataFrame) -> DataFrame:
    """Delimited beacon readings ``user,rack,time`` as pings.

    Fields are trimmed; the clock is read leniently (minute 60 is the next
    hour).  Lines with fewer than three fields, an empty user or rack, or a
    time not shaped ``yyyy-MM-dd HH:mm:ss`` give no row.
    """
    parts = split_fields(F.col("value"))
    user, rack, time = (F.trim(field(parts, 1)), F.trim(field(parts, 2)), F.trim(field(parts, 3)))
    return (lines.select("line_no", user.alias("user_id"), rack.alias("rack_id"),
                         lenient_timestamp(time).alias("ts"))
            .where((F.col("user_id") != "") & (F.col("rack_id") != "") & F.col("ts").isNotNull()))


def cart_table_rows(lines: DataFrame) -> DataFrame:
    """Cart lines ``user,product,name,category`` as four text columns by
    position; only the product id is trimmed."""
    parts = split_fields(F.col("value"))
    return lines.select("line_no", field(parts, 1).alias("user_id"),
                        F.trim(field(parts, 2)).alias("product_id"),
                        field(parts, 3).alias("product_name"),
                        field(parts, 4).alias("category_id"))


def cart_user_products(lines: DataFrame) -> DataFrame:
    """``user_id, product_id`` of cart lines, both trimmed; lines with fewer
    than two fields or an empty user or product give nothing."""
    parts = split_fields(F.col("value"))
    return (lines.select("line_no", F.trim(field(parts, 1)).alias("user_id"),
                         F.trim(field(parts, 2)).alias("product_id"))
            .where((F.col("user_id") != "") & (F.col("product_id") != "")))

"""Rebuilding the stored history from the archived raw feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import decode
from aislewise.sinks.versions import Snapshot


def first_receipts(feed: DataFrame) -> DataFrame:
    """Each decoded line of the feed once, as first received (smallest ``seq``),
    with ``repeats``, how often the same text came again.

    Lines are grouped by a digest of their text.  Each task keeps one row per
    text before the shuffle, so a line sent over and over costs no more."""
    taken = {c: c for c in ("seq", "route", "wire_format")}
    taken |= {"user_id": F.coalesce("p_user_id", "c_user_id"), "org_id": F.coalesce("p_org_id", "c_org_id"),
              "store_id": F.when(F.col("route") == "location", F.col("p_store_id")).otherwise(F.col("c_store_id")),
              "ts": F.when(F.col("route") == "location", F.col("p_ts")).otherwise(F.col("c_ts")),
              "event_id": "p_event_id", "rack_id": "p_rack_id", "loc_event_type": "p_loc_event_type",
              "order_id": "c_order_id", "items": "c_items"}
    row = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in taken.items()])
    decoded = decode.take_rows(decode.classify_feed(feed), F.col("route") != "reject",
                               F.sha2("value", 256).alias("_text"), row.alias("_row"))
    return (decoded.groupBy("_text").agg(F.min("_row").alias("_row"), (F.count("*") - 1).alias("repeats"))
            .select("_row.*", "repeats").withColumn("date", F.to_date("ts")))


class StoreHistory:
    """The tables of a rebuilt history: ``pings``, ``checkouts`` and
    ``order_lines`` by event date, ``quarantine``, and the daily ``report``.

    Each is replaced as a whole, and readers keep the old one until then."""

    TABLES = ("pings", "checkouts", "order_lines", "quarantine", "report")

    def __init__(self, spark: SparkSession, out_dir: str):
        self.tables = {name: Snapshot(spark, f"{out_dir.rstrip('/')}/{name}") for name in ("receipts", "rejects", *self.TABLES)}

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def _publish(self, name: str, rows: DataFrame, *partition_by: str) -> None:
        self.tables[name].publish(rows.hint("rebalance", *partition_by) if partition_by else rows, partition_by)

    def rebuild(self, feed: DataFrame) -> DataFrame:
        """Write all tables from the whole feed and return the report.

        Raises ``ValueError`` before any table changes if the kept, repeated and
        quarantined lines don't add up to the feed."""
        self._publish("receipts", first_receipts(feed))
        self._publish("rejects", decode.reject_lines(feed))
        receipts, rejected = self.read("receipts"), self.read("rejects")
        kept, repeated = receipts.agg(F.count("*"), F.coalesce(F.sum("repeats"), F.lit(0))).first()
        lines, bad = feed.count(), rejected.count()
        if kept + repeated + bad != lines:
            raise ValueError(f"{kept} kept, {repeated} repeated and {bad} quarantined lines of {lines}")
        self._publish("quarantine", rejected)
        head = ["seq", "user_id", "org_id", "store_id", "ts", "wire_format", "date"]
        checkouts = receipts.where("route = 'checkout'")
        self._publish("pings", receipts.where("route = 'location'").select(
            *head, "event_id", "rack_id", "loc_event_type"), "date")
        self._publish("checkouts", checkouts.select(*head, "order_id"), "date")
        self._publish("order_lines", checkouts.select(*head, "order_id", F.inline("items")), "date")
        self._publish("report", store_days(receipts))
        return self.read("report")


def items_amount(items: str) -> Column:
    """Exact sum of price times quantity over an item list; a null price or
    quantity adds nothing."""
    return F.coalesce(F.aggregate(items, F.lit(0).cast("decimal(38,2)"), lambda total, i: (
        total + F.coalesce(i["unit_price"] * i["quantity"], F.lit(0))).cast("decimal(38,2)")), F.lit(0))


def store_days(receipts: DataFrame) -> DataFrame:
    """Pings, visitors, checkouts, revenue and repeats per store and date."""
    is_ping = F.col("route") == "location"
    shoppers = (receipts.withColumn("amount", items_amount("items")).groupBy("store_id", "date", "user_id")
                .agg(F.count_if(is_ping).alias("pings"), F.count_if(~is_ping).alias("checkouts"),
                     F.sum("amount").alias("revenue"), F.sum("repeats").alias("repeats")))
    return (shoppers.groupBy("store_id", "date")
            .agg(F.sum("pings").alias("pings"), F.count_if(F.col("pings") > 0).alias("visitors"),
                 F.sum("checkouts").alias("checkouts"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                 F.sum("repeats").alias("repeats")))

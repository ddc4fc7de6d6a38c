"""Data-quality reports over the stored logs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aislewise.operators.enrich import small_side

MONEY_SUM = "decimal(38,2)"


def _nonempty(items: Column, value: Column) -> Column:
    return F.when(F.size(items) > 0, value)


def lines_net_amount(items: str = "items") -> Column:
    """Net amount of a checkout's lines: price times quantity less the
    discount, summed exactly.  Null when the list is empty or null, or when
    a line lacks its price or quantity (the total is then unknown)."""
    arr = F.col(items)
    total = F.aggregate(arr, F.lit(0).cast(MONEY_SUM), lambda acc, e: (
        acc + e["unit_price"] * e["quantity"] - F.coalesce(e["discount"], F.lit(0))
    ).cast(MONEY_SUM))
    return _nonempty(arr, total)


def lines_quantity(items: str = "items") -> Column:
    """Units over a checkout's lines; null when empty, null or incomplete."""
    arr = F.col(items)
    return _nonempty(arr, F.aggregate(arr, F.lit(0).cast("long"),
                                      lambda acc, e: acc + e["quantity"]))


def invoice_mismatches(checkouts: DataFrame) -> DataFrame:
    """Checkouts whose invoice amount or quantity disagrees with their lines.

    Only comparable values are compared: a null invoice field, or lines
    whose total is unknown, never count as a mismatch.  Each checkout row is
    judged on its own, so this is a filter with no shuffle.
    """
    amount, qty = lines_net_amount(), lines_quantity()
    judged = checkouts.select("order_id", "store_id", "ts", "invoice_amount",
                              amount.alias("lines_amount"), "invoice_quantity",
                              qty.alias("lines_quantity"))
    differs = ((F.col("invoice_amount") != F.col("lines_amount"))
               | (F.col("invoice_quantity") != F.col("lines_quantity")))
    return judged.where(F.coalesce(differs, F.lit(False)))


def beacon_outages(pings: DataFrame, racks: DataFrame, min_days: int = 7) -> DataFrame:
    """Racks not heard on ``min_days`` or more successive open days of their
    store, days on which anything was pinged there.

    A store's open days are numbered, and an outage is a gap between the numbers
    of two days on which a rack was heard.  The days themselves are not gone
    through for each rack."""
    by_day = Window.partitionBy("store_id").orderBy("date")
    opened = (pings.groupBy("store_id", F.to_date("ts").alias("date")).agg(F.count("*").alias("n"))
              .withColumns({"day": F.row_number().over(by_day), "until": F.sum("n").over(by_day)}))
    own = small_side(racks.select("rack_id", "store_id"))
    heard = (pings.join(own, ["rack_id", "store_id"]).select("rack_id", "store_id", F.to_date("ts").alias("date")).distinct()
             .join(opened.select("store_id", "date", "day"), ["store_id", "date"]).select("rack_id", "store_id", "day"))
    last = opened.groupBy("store_id").agg(F.max("day").alias("last"))
    edges = racks.select("rack_id", "store_id").join(last, "store_id").select(
        "rack_id", "store_id", F.explode(F.array(F.lit(0), F.col("last") + 1)).alias("day"))
    gaps = (heard.unionByName(edges)
            .withColumn("next", F.lead("day").over(Window.partitionBy("rack_id", "store_id").orderBy("day")))
            .where(F.col("next") - F.col("day") > min_days)
            .select("rack_id", "store_id", (F.col("day") + 1).alias("first"), (F.col("next") - 1).alias("final")))
    begin = opened.select("store_id", F.col("day").alias("first"), F.col("date").alias("first_day"),
                          (F.col("until") - F.col("n")).alias("before"))
    end = opened.select("store_id", F.col("day").alias("final"), F.col("date").alias("last_day"), "until")
    return (gaps.join(begin, ["store_id", "first"]).join(end, ["store_id", "final"]).join(last, "store_id")
            .select("rack_id", "store_id", "first_day", "last_day",
                    (F.col("final") - F.col("first") + 1).cast("long").alias("open_days"),
                    (F.col("until") - F.col("before")).alias("store_pings"), (F.col("final") == F.col("last")).alias("ongoing")))


def unmatched_ids(pings: DataFrame, lines: DataFrame, racks: DataFrame, dim: DataFrame) -> DataFrame:
    """Rack and category ids of the logs that no dimension row has, how many
    rows and how much revenue reports lose through each, and the known id that
    differs only in outer spaces or the case of A to Z."""
    def plain(name: str) -> Column:
        return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)

    def unknown(rows: DataFrame, kind: str, known: DataFrame) -> DataFrame:
        known = known.distinct()
        meant = small_side(known.groupBy(plain("id").alias("plain")).agg(F.min("id").alias("suggestion")))
        lost = (rows.where(F.col("id").isNotNull()).join(small_side(known), "id", "left_anti").groupBy("store_id", "id")
                .agg(F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                     F.sum("amount").cast("decimal(38,2)").alias("revenue")))
        return (lost.withColumn("plain", plain("id")).join(meant, "plain", "left")
                .select(F.lit(kind).alias("kind"), "store_id", "id", "n", "first_ts", "last_ts", "revenue", "suggestion"))

    amount = F.coalesce(F.col("unit_price") * F.col("quantity"), F.lit(0)).alias("amount")
    return unknown(pings.select("store_id", F.col("rack_id").alias("id"), "ts", F.lit(None).cast("decimal(29,2)").alias("amount")),
                   "rack", racks.select(F.col("rack_id").alias("id"))).unionByName(
        unknown(lines.select("store_id", F.col("category_id").alias("id"), "ts", amount), "category",
                dim.select(F.col("category_id").cast("string").alias("id"))))

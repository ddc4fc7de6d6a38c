"""Offers to shoppers who stopped at a category but bought nothing from it that day.

A shopper's pings and purchases in one store on one UTC day meet under one key
of the stream's state, whatever their order of arrival.  A batch therefore looks
up only the shoppers it holds.  The state keeps a small row for each key for good,
as a late event may belong to any day, so it should lie in RocksDB
(``runner.use_rocksdb_state``).

Two tables are written under the batch's number, so that a replay replaces its
own rows:

* ``outbox``: a message when an offer is made and one when it is withdrawn;
* ``offers``: the latest ping of each offer, added up by ``BatchSums``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aislewise.operators import decode, enrich
from aislewise.sinks.files import write_batch_folder
from aislewise.sinks.versions import BatchSums, finished
from aislewise.streaming import runner

SHOPPER_DAY = ["store_id", "date", "user_id"]
KEY = [*SHOPPER_DAY, "category_name"]
KEY_SCHEMA = "store_id string, date date, user_id string, category_name string"
MESSAGES = f"offer_id string, action string, {KEY_SCHEMA}"


def category_signals(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """``KEY``, ``bought`` and ``at`` (microseconds): a row for each category on
    a pinged rack and for each item bought, from feed lines of any format.

    Racks and items of no named category give nothing.  Both kinds go through
    one join, so each line is decoded once.
    """
    named = dim.where(F.col("category_name").isNotNull())
    by_rack = named.select(F.lit(False).alias("bought"), F.col("rack_id").alias("id"), "category_name")
    by_item = named.select(F.lit(True).alias("bought"), F.col("category_id").cast("string").alias("id"), "category_name")
    names = enrich.small_side(by_rack.union(by_item).distinct())

    def signal(route: str, bought: bool, id_col: Column) -> Column:
        return F.struct(*[F.col(f"{route}_{c}").alias(c) for c in ("store_id", "user_id", "ts")],
                        F.lit(bought).alias("bought"), id_col.alias("id"))

    found = (F.when(F.col("route") == "location", F.array(signal("p", False, F.col("p_rack_id"))))
             .when(F.col("route") == "checkout",
                   F.transform("c_items", lambda item: signal("c", True, item["category_id"]))))
    return (decode.classify_feed(feed).select(F.inline(found)).join(names, ["bought", "id"])
            .select("store_id", F.to_date("ts").alias("date"), "user_id", "category_name", "bought",
                    F.unix_micros("ts").alias("at")))


def follow_up(shopper_day: tuple, signals: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What a batch changes for one shopper, store and day: offers made, moved to
    a later ping, or withdrawn.  After a purchase there is nothing left to offer."""
    seen, bought = state.get if state.exists else ({}, [])
    seen, bought = dict(seen), set(bought)
    offered = seen.keys() - bought
    touched = set()
    for rows in signals:
        for category, is_purchase, at in zip(rows["category_name"], rows["bought"], rows["at"]):
            touched.add(category)
            if is_purchase:
                bought.add(category)
            else:
                seen[category] = max(at, seen.get(category, at))
    state.update((seen, sorted(bought)))
    changes = [(*shopper_day, c, seen[c], c in bought, "withdraw" if c in bought else None if c in offered else "offer")
               for c in sorted(touched & seen.keys()) if c in offered or c not in bought]
    if changes:
        # Most tables hold a few rows, and guessing the type of each column would take longer than all else here.
        yield pd.DataFrame(changes, columns=[*KEY, "last", "withdrawn", "action"], dtype=object)


def open_offers(offers: DataFrame) -> DataFrame:
    """Each offer with its latest ping, without those withdrawn.  A withdrawn
    offer is never made again, so totals need not remember it."""
    return (offers.groupBy(*KEY).agg(F.max("last_ts").alias("last_ts"), F.bool_or("withdrawn").alias("withdrawn"))
            .where(~F.col("withdrawn")))


class MissedSaleOffers:
    """The tables of one deployment under ``out_dir``, and the stream that
    keeps them current."""

    def __init__(self, spark: SparkSession, out_dir: str, dim: DataFrame, compact_every: int = 100):
        self.spark, self.out, self.dim = spark, out_dir.rstrip("/"), dim
        self.offers = BatchSums(spark, f"{self.out}/offers", open_offers,
                                f"{KEY_SCHEMA}, last_ts timestamp, withdrawn boolean", compact_every)

    def start(self, feed: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        changes = category_signals(feed, self.dim).groupBy(*SHOPPER_DAY).applyInPandasWithState(
            follow_up, f"{KEY_SCHEMA}, last long, withdrawn boolean, action string",
            "seen map<string,long>, bought array<string>", "update", GroupStateTimeout.NoTimeout)
        writer = changes.writeStream.outputMode("update").foreachBatch(self._write)
        return runner.start(writer, f"{self.out}/_checkpoint", trigger)

    def _write(self, changes: DataFrame, batch_id: int) -> None:
        changes = changes.persist()  # so that the state is read and updated once
        try:
            offer_id = F.sha2(F.to_json(F.struct(*KEY)), 256).alias("offer_id")
            messages = changes.where(F.col("action").isNotNull()).select(offer_id, "action", *KEY)
            write_batch_folder(messages, f"{self.out}/outbox", batch_id)
            self.offers.write(changes.select(*KEY, F.timestamp_micros("last").alias("last_ts"), "withdrawn"), batch_id)
        finally:
            changes.unpersist()

    def outbox(self) -> DataFrame:
        """All messages: each ``offer_id`` is offered once, and withdrawn at most once."""
        folders = [f"{self.out}/outbox/batch_id={n}" for n in finished(self.spark, f"{self.out}/outbox", "batch_id")]
        return (self.spark.read.schema(MESSAGES).parquet(*folders) if folders
                else self.spark.createDataFrame([], MESSAGES))

    def missed_sales(self) -> DataFrame:
        """The offers that stand, with the latest ping of each."""
        return self.offers.read().select(*KEY, "last_ts")

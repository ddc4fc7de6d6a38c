"""Daily rack footfall and daily product line counts from the v1 feed.

Each micro-batch is decoded and counted once, and its counts are written under
the batch's number.  ``summary`` adds them up, so a batch never reads earlier
ones, a replay replaces its own counts, and late lines update their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import decode
from aislewise.sinks.versions import BatchSums
from aislewise.streaming import runner


def daily_counts(feed: DataFrame) -> DataFrame:
    """``kind, date, id, n`` of the v1 lines of the feed."""
    # A line is a ping with a rack or a checkout with items, so one pass yields both kinds.
    counted = F.when(F.col("route") == "location", F.array(F.struct(
        F.lit("rack").alias("kind"), F.col("p_rack_id").alias("id"), F.lit(True).alias("counts")))
    ).when(F.col("route") == "checkout", F.transform("c_items", lambda i: F.struct(
        F.lit("product").alias("kind"), i["product_id"].alias("id"),
        i["quantity"].isNotNull().alias("counts"))))
    date = F.to_date(F.when(F.col("route") == "location", F.col("p_ts")).otherwise(F.col("c_ts")))
    # A filter on the format would be pushed below the decoding and parse each line again.
    of_v1 = F.inline(F.when(F.col("wire_format") == "v1", counted))
    return (decode.classify_feed(feed).select(date.alias("date"), of_v1).where(F.col("id").isNotNull())
            .groupBy("kind", "date", "id").agg(F.count_if("counts").alias("n")))


class V1DailyCounts:
    """Folders of one deployment and its batch function."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.sums = BatchSums(
            spark, f"{self.out}/sums", lambda s: s.groupBy("kind", "date", "id").agg(F.sum("n").alias("n")),
            "kind string, date date, id string, n long")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.sums.write(daily_counts(batch), batch_id)

    def start(self, feed: DataFrame, trigger: dict | None = None):
        writer = feed.writeStream.foreachBatch(self.process_batch)
        return runner.start(writer, f"{self.out}/_checkpoint", trigger)

    def summary(self) -> DataFrame:
        """Current daily counts: ``kind, date, id, n``."""
        return self.sums.read()

"""Store tables kept current from the live v2 feed.

Every micro-batch of raw feed lines is decoded once (and persisted for the
batch).  Lines that are not valid v2 events go to a quarantine table with a
reason; the rest are appended to three fact tables:

* ``ping_facts``: a row per ping;
* ``line_facts``: a row per order line;
* ``visit_facts``: a row per ping of a known shopper, with calendar fields.

Summaries are sums that can be added up, written under the batch's number.  A
batch's cost therefore depends on the batch alone, a replayed batch or a restart
replaces its own rows, and a late event counts in the period it belongs to.
``StoreProfile`` keeps them by exact timestamp, ``StorePeriods`` by day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import decode, enrich, shoppers
from aislewise.sinks.files import write_batch_folder
from aislewise.sinks.versions import BatchSums
from aislewise.streaming import runner

MEASURES = "footfall long, sale_count long, revenue decimal(38,2)"
FACTS = ("ping_facts", "line_facts", "visit_facts")
ITEM_FIELDS = ("order_item_id", "product_id", "category_id", "quantity", "unit_price", "discount")


def add_measures(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Footfall, sale count and revenue per ``keys``; a missing measure is 0."""
    return sums.groupBy(*keys).agg(
        F.sum("footfall").cast("long").alias("footfall"),
        F.sum("sale_count").cast("long").alias("sale_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def category_measures(pings: DataFrame, lines: DataFrame, dim: DataFrame, dim_by_text: DataFrame) -> DataFrame:
    """A row with one measure per ping and category on its rack, and per order
    line of a known category.  Both kinds are in one union of measure columns,
    so that they are shuffled once instead of aggregated apart and joined."""
    row = ["org_id", "store_id", "ts", "category_id", "category_name"]
    foot = (pings.where(F.col("rack_id").isNotNull()).join(dim, "rack_id")
            .select(*row, F.lit(1).alias("footfall"), F.lit(0).alias("sale_count"),
                    F.lit(None).cast("decimal(29,2)").alias("revenue")))
    sold = (lines.withColumnRenamed("category_id", "line_category").join(dim_by_text, "line_category")
            .select(*row, F.lit(0).alias("footfall"), F.lit(1).alias("sale_count"),
                    (F.col("unit_price") * F.col("quantity")).alias("revenue")))
    return foot.unionByName(sold)


class StoreFeed:
    """Folders of one deployment and its batch function; subclasses add the
    summaries."""

    def __init__(self, spark: SparkSession, out_dir: str, dim: DataFrame):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.dim = enrich.small_side(dim.select("rack_id", "category_id", "category_name"))
        self.dim_by_text = enrich.small_side(
            dim.select(F.col("category_id").cast("string").alias("line_category"),
                       "category_id", "category_name").dropDuplicates(["line_category"]))

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        classified = decode.classify_feed(batch).persist()
        try:
            self._quarantine(classified, batch_id)
            v2 = classified.where(F.col("wire_format") == "v2")
            pings = v2.where(F.col("route") == "location").select(
                F.col("p_event_id").alias("event_id"), F.col("p_user_id").alias("user_id"),
                F.col("p_org_id").alias("org_id"), F.col("p_store_id").alias("store_id"),
                F.col("p_rack_id").alias("rack_id"), F.col("p_ts").alias("ts"))
            lines = (v2.where(F.col("route") == "checkout")
                     .select(F.col("c_order_id").alias("order_id"), F.col("c_user_id").alias("user_id"),
                             F.col("c_org_id").alias("org_id"), F.col("c_store_id").alias("store_id"),
                             F.col("c_ts").alias("ts"), F.explode("c_items").alias("_i"))
                     .select("order_id", "user_id", "org_id", "store_id", "ts",
                             *[F.col(f"_i.{c}").alias(c) for c in ITEM_FIELDS]))
            visits = pings.where(F.col("user_id").isNotNull())
            for name, rows in zip(FACTS, (pings, lines, shoppers.visit_facts(visits))):
                write_batch_folder(rows, self.path(name), batch_id)
            self._add_sums(pings, lines, visits, batch_id)
        finally:
            classified.unpersist()

    def _quarantine(self, classified: DataFrame, batch_id: int) -> None:
        bad = (classified.where((F.col("route") == "reject") | (F.col("wire_format") != "v2"))
               .select("seq", "value",
                       F.coalesce("reason", F.lit("not_v2")).alias("reason")))
        write_batch_folder(bad, self.path("quarantine"), batch_id)

    def _add_sums(self, pings: DataFrame, lines: DataFrame, visits: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def start(self, feed_stream: DataFrame, trigger: dict | None = None):
        writer = feed_stream.writeStream.foreachBatch(self.process_batch)
        return runner.start(writer, self.path("_checkpoint"), trigger)

    def facts(self, name: str) -> DataFrame:
        """One of the fact tables, each event once a received line."""
        return self.spark.read.parquet(self.path(name))

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.path("quarantine"))


class StoreProfile(StoreFeed):
    """Footfall, sale count and revenue per category, and visitors, by exact
    timestamp."""

    PROFILE = ["org_id", "store_id", "ts", "category_id", "category_name"]
    VISIT = ["org_id", "store_id", "ts", "user_id"]

    def __init__(self, spark: SparkSession, out_dir: str, dim: DataFrame, compact_every: int = 100):
        super().__init__(spark, out_dir, dim)
        self.profile_sums = BatchSums(
            spark, self.path("profile_sums"), lambda s: add_measures(s, self.PROFILE),
            f"org_id string, store_id string, ts timestamp, category_id long, category_name string, {MEASURES}",
            compact_every)
        self.visit_sums = BatchSums(
            spark, self.path("visit_sums"), lambda s: s.groupBy(*self.VISIT).agg(F.sum("pings").alias("pings")),
            "org_id string, store_id string, ts timestamp, user_id string, pings long", compact_every)

    def _add_sums(self, pings: DataFrame, lines: DataFrame, visits: DataFrame, batch_id: int) -> None:
        measures = category_measures(pings, lines, self.dim, self.dim_by_text)
        self.profile_sums.write(add_measures(measures, self.PROFILE), batch_id)
        self.visit_sums.write(visits.groupBy(*self.VISIT).agg(F.count("*").alias("pings")), batch_id)

    def profile(self) -> DataFrame:
        """The current profile by exact timestamp."""
        return self.profile_sums.read()

    def visitors(self, grain: str = "time") -> DataFrame:
        """The current new and repeat visitors by exact timestamp, ``day``,
        ``month`` or ``year``."""
        return shoppers.visitors(self.visit_sums.read(), grain, weight="pings")


class StorePeriods(StoreFeed):
    """Daily category tables, and daily, monthly and yearly visitors."""

    CATEGORY = ["org_id", "store_id", "date", "category_name"]
    VISIT = ["org_id", "store_id", "date", "user_id"]
    COLUMNS = ("kind", "org_id", "store_id", "grain", "year", "month", "day", "id", "footfall", "sale_count",
               "revenue", "visit_count", "visitor_type")

    def __init__(self, spark: SparkSession, out_dir: str, dim: DataFrame, compact_every: int = 100):
        super().__init__(spark, out_dir, dim)
        self.category_days = BatchSums(
            spark, self.path("category_days"), lambda s: add_measures(s, self.CATEGORY),
            f"org_id string, store_id string, date date, category_name string, {MEASURES}", compact_every)
        self.visitor_days = BatchSums(
            spark, self.path("visitor_days"), lambda s: s.groupBy(*self.VISIT).agg(F.sum("pings").alias("pings")),
            "org_id string, store_id string, date date, user_id string, pings long", compact_every)

    def _add_sums(self, pings: DataFrame, lines: DataFrame, visits: DataFrame, batch_id: int) -> None:
        measures = category_measures(pings, lines, self.dim, self.dim_by_text).withColumn("date", F.to_date("ts"))
        self.category_days.write(add_measures(measures, self.CATEGORY), batch_id)
        days = visits.withColumn("date", F.to_date("ts")).groupBy(*self.VISIT).agg(F.count("*").alias("pings"))
        self.visitor_days.write(days, batch_id)

    def visitors(self, grain: str) -> DataFrame:
        """The current new and repeat visitors by ``day``, ``month`` or ``year``."""
        days = self.visitor_days.read().withColumn("ts", F.col("date").cast("timestamp"))
        return shoppers.visitors(days, grain, weight="pings")

    def tables(self) -> DataFrame:
        """All current tables in one: category rows by day, and visitor rows by
        day, month and year, told apart by ``kind`` and ``grain``."""
        date = F.col("date")
        days = self.category_days.read().select(
            F.lit("category").alias("kind"), "org_id", "store_id", F.lit("day").alias("grain"),
            F.year(date).alias("year"), F.month(date).alias("month"), F.dayofmonth(date).alias("day"),
            F.col("category_name").alias("id"), "footfall", "sale_count", "revenue")
        visitors = [self.visitors(grain).withColumns({"kind": F.lit("visitor"), "grain": F.lit(grain)})
                    .withColumnRenamed("user_id", "id") for grain in ("day", "month", "year")]
        every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [days, *visitors])
        return every.select(*self.COLUMNS)

"""Streaming pipelines over the live feeds.

Each function takes a streaming DataFrame and an output folder, starts one
query (or several) with its own checkpoint under that folder and returns the
started queries.  Writes are exactly-once: file sinks keep a commit log, and
``foreachBatch`` writers key every write by batch id so a replay replaces its
own output.  Readers of the outputs are beside each pipeline.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions import calendar as cal
from aislewise.functions.text import tokenize
from aislewise.operators import decode, enrich, tables
from aislewise.schemas import PINGS
from aislewise.sinks.catalog import point_table
from aislewise.sinks.files import write_batch_folder
from aislewise.sinks.outbox import alert_rows
from aislewise.sinks.versions import BatchSums, Snapshot
from aislewise.streaming import runner

ARCHIVE_SCHEMA = T.StructType(PINGS.fields + [T.StructField("event_date", T.DateType())])
ALERT_SCHEMA = T.StructType([T.StructField(c, T.StringType())
                             for c in ("alert_id", "user_id", "product_id", "message")]
                            + [T.StructField("batch_id", T.LongType())])
BATCH_EXPORT_SCHEMA = T.StructType(PINGS.fields + [T.StructField("batch_id", T.LongType())])


def _cp(out: str, name: str = "_checkpoint") -> str:
    return f"{out.rstrip('/')}/{name}"


# Pings archived as JSON partitioned by event date.

def archive_pings_by_date(feed: DataFrame, out: str, trigger=None) -> StreamingQuery:
    """Append decoded pings as JSON files in ``event_date=`` folders.

    The file sink's commit log makes restarts lose or duplicate no file.
    """
    pings = decode.decode_pings(feed).withColumn("event_date", F.to_date("ts"))
    writer = (pings.writeStream.format("json").partitionBy("event_date")
              .option("path", f"{out}/archive").outputMode("append"))
    return runner.start(writer, _cp(out), trigger)


def read_ping_archive(spark: SparkSession, out: str) -> DataFrame:
    """The archive read back with its declared schema, columns by name."""
    df = spark.read.schema(ARCHIVE_SCHEMA).json(f"{out}/archive")
    return df.select(*[f.name for f in ARCHIVE_SCHEMA.fields])


# Each micro-batch of pings to its own JSON folder.

def export_ping_batches(feed: DataFrame, out: str, trigger=None) -> StreamingQuery:
    """Write every micro-batch of decoded pings to ``batch_id=<id>`` as JSON;
    a replayed batch rewrites its own folder."""
    pings = decode.decode_pings(feed)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, f"{out}/batches", batch_id, fmt="json")

    return runner.start(pings.writeStream.foreachBatch(write), _cp(out), trigger)


def read_ping_batches(spark: SparkSession, out: str) -> DataFrame:
    df = spark.read.schema(BATCH_EXPORT_SCHEMA).json(f"{out}/batches")
    return df.select(*[f.name for f in BATCH_EXPORT_SCHEMA.fields])


# Stream-static enrichment.

def join_racks(feed: DataFrame, racks: DataFrame, out: str, trigger=None) -> StreamingQuery:
    """Decoded pings joined to a static rack table (broadcast after a size
    check), appended to a Parquet table."""
    pings = decode.decode_pings(feed).select("seq", "user_id", "store_id", "rack_id", "ts")
    joined = enrich.rack_store(pings, racks).select("seq", "user_id", "store_id", "rack_id", "ts",
                                                    "rack_store_id")
    writer = joined.writeStream.format("parquet").option("path", f"{out}/joined")
    return runner.start(writer, _cp(out), trigger)


# Snapshot of the current daily category footfall.

def footfall_snapshot(feed: DataFrame, dim: DataFrame, out: str, trigger=None) -> StreamingQuery:
    """Keep the whole current daily category footfall as a ``Snapshot``,
    replaced after each trigger.  Counts live in the checkpointed state
    store, so a restart resumes without double counting."""
    pings = decode.decode_pings(feed)
    cats = enrich.ping_categories(pings, dim)
    counts = (cats.groupBy("org_id", "store_id", F.to_date("ts").alias("date"), "category_name")
              .agg(F.count(F.lit(1)).alias("footfall")))
    snapshot = Snapshot(feed.sparkSession, f"{out}/snapshot")

    def write(batch: DataFrame, batch_id: int) -> None:
        d = F.col("date")
        snapshot.publish(batch.select("org_id", "store_id", F.year(d).alias("year"), F.month(d).alias("month"),
                                      F.dayofmonth(d).alias("day"), "category_name", "footfall"))

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return runner.start(writer, _cp(out), trigger)


# Tagged beacon history.

BEACON_HISTORY_COLUMNS = ["line_no", "user_id", "rack_id", "ts", "day", "month", "quarter",
                          "ts_plus_24h"]


def beacon_calendar(lines: DataFrame, out: str, trigger=None) -> StreamingQuery:
    """Parse delimited beacon lines and append them, tagged with day, month,
    quarter and the time 24 hours later, to the ping history."""
    tagged = decode.beacon_pings(lines).select(
        "line_no", "user_id", "rack_id", "ts", cal.day("ts").alias("day"),
        cal.month("ts").alias("month"), cal.quarter("ts").alias("quarter"),
        cal.plus_24h("ts").alias("ts_plus_24h"))
    writer = tagged.writeStream.format("parquet").option("path", f"{out}/history")
    return runner.start(writer, _cp(out), trigger)


# Allergen alerts through a durable outbox.

ALERT_SALTS = 16

def allergen_alerts(cart_lines: DataFrame, allergens: DataFrame, out: str,
                    trigger=None) -> StreamingQuery:
    """One alert per distinct shopper and listed allergen product.

    Cart lines are matched to the allergen list (a small static table,
    broadcast after a size check); a streaming deduplication on the pair
    keeps each alert to its first appearance over the whole stream, and each
    batch's alerts are written to ``outbox/batch_id=<id>``.  Replays rewrite
    the same folder; a batch without alerts writes nothing.
    """
    pairs = decode.cart_user_products(cart_lines)
    listed = enrich.product_semi_join(pairs, allergens)
    # Two-stage deduplication: a pair seen very often is first spread over
    # ALERT_SALTS tasks by a salt of its line, so the final stage receives
    # at most ALERT_SALTS rows per pair over the whole stream.
    salted = listed.select("user_id", "product_id",
                           F.pmod(F.xxhash64("line_no"), F.lit(ALERT_SALTS)).alias("_salt"))
    firsts = (salted.dropDuplicates(["user_id", "product_id", "_salt"])
              .dropDuplicates(["user_id", "product_id"]).drop("_salt"))
    alerts = alert_rows(firsts)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                write_batch_folder(batch, f"{out}/outbox", batch_id)
        finally:
            batch.unpersist()

    return runner.start(alerts.writeStream.foreachBatch(write), _cp(out), trigger)


# Live per-shopper ping counts, published as a catalog table.

USER_COUNTS_SQL = """
SELECT user_id, org_id, count({counted}) AS n
FROM {view}
WHERE user_id IS NOT NULL
GROUP BY user_id, org_id
"""


def _publish_user_counts(events: DataFrame, counted: str, table: str, out: str, wire_format: str,
                         trigger) -> StreamingQuery:
    """Count events per shopper with SQL over a streaming view and publish the
    complete result after each trigger as a catalog table."""
    view = f"{table}_source"
    events.where(F.col("wire_format") == wire_format).createOrReplaceTempView(view)
    counts = events.sparkSession.sql(USER_COUNTS_SQL.format(view=view, counted=counted))
    return publish_table(counts, table, out, trigger)


def publish_user_ping_counts(feed: DataFrame, table: str, out: str, trigger=None,
                             wire_format: str = "v1") -> StreamingQuery:
    """Rack pings per shopper as a live table."""
    return _publish_user_counts(decode.decode_pings(feed), "rack_id", table, out, wire_format, trigger)


def publish_user_checkout_counts(feed: DataFrame, table: str, out: str, trigger=None,
                                 wire_format: str = "v1") -> StreamingQuery:
    """Checkouts per shopper, empty ones included, as a live table."""
    return _publish_user_counts(decode.decode_checkouts(feed), "*", table, out, wire_format, trigger)


def publish_table(aggregate: DataFrame, table: str, out: str, trigger=None) -> StreamingQuery:
    """Publish the complete result of a streaming aggregate as a catalog
    table after each trigger (a queryable live view).  The table is written
    by the executors, so nothing passes through the driver, and it changes over
    to the new rows once they are all written."""
    snapshot = Snapshot(aggregate.sparkSession, f"{out}/{table}")

    def publish(batch: DataFrame, batch_id: int) -> None:
        point_table(aggregate.sparkSession, table, snapshot.publish(batch))

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(publish)
    return runner.start(writer, _cp(out, f"_checkpoint_{table}"), trigger)


# Running extrema, emitted as updates.

def _extrema_log(spark: SparkSession, out: str, key: str) -> BatchSums:
    """Extrema only grow apart, so the latest value of each key is the max of
    its maxima and the min of its minima."""
    return BatchSums(spark, f"{out}/updates", lambda u: u.groupBy(key).agg(
        F.max("max_value").alias("max_value"), F.min("min_value").alias("min_value")))


def running_extrema(checkouts: DataFrame, out: str, key: str = "store_id",
                    value: str = "invoice_amount", trigger=None) -> StreamingQuery:
    """Running largest and smallest value per key; each trigger writes the
    keys whose extrema changed (update mode) to its own batch folder."""
    agg = checkouts.groupBy(key).agg(F.max(value).alias("max_value"),
                                     F.min(value).alias("min_value"))
    log = _extrema_log(checkouts.sparkSession, out, key)
    return runner.start(agg.writeStream.outputMode("update").foreachBatch(log.write), _cp(out), trigger)


def read_extrema(spark: SparkSession, out: str, key: str = "store_id") -> DataFrame:
    """Current extrema per key."""
    return _extrema_log(spark, out, key).read()


# Counts kept as update logs (windows, words).

def _count_log(spark: SparkSession, out: str, keys: list[str], count: str = "n") -> BatchSums:
    """Counts only grow, so the largest value written for a key is current."""
    return BatchSums(spark, f"{out}/updates", lambda u: u.groupBy(*keys).agg(F.max(count).alias(count)))


def _update_log(counts: DataFrame, out: str, keys: list[str], trigger=None) -> StreamingQuery:
    log = _count_log(counts.sparkSession, out, keys)
    return runner.start(counts.writeStream.outputMode("update").foreachBatch(log.write), _cp(out), trigger)


def read_running_counts(spark: SparkSession, out: str, keys: list[str], count: str = "n") -> DataFrame:
    """Current counts per ``keys``."""
    return _count_log(spark, out, keys, count).read()


def sliding_counts(pings: DataFrame, out: str, size: str = "3 seconds", slide: str = "2 seconds",
                   trigger=None) -> StreamingQuery:
    """Pings per sliding event-time window (epoch-aligned starts).  No
    watermark: late rows still update their windows."""
    w = F.window("ts", size, slide)
    counts = (pings.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))
    return _update_log(counts, out, ["window_start", "window_end"], trigger)


def running_word_counts(docs: DataFrame, out: str, trigger=None) -> StreamingQuery:
    """Running count of every token of a stream of texts."""
    counts = tokenize(docs.select("text")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _update_log(counts, out, ["word"], trigger)


# Time buckets.

def tag_time_buckets(pings: DataFrame, out: str, width: str = "30 seconds",
                     trigger=None) -> StreamingQuery:
    """Append each ping with the start of its time bucket to a Parquet table."""
    tagged = pings.select("user_id", "rack_id", "ts", cal.time_bucket("ts", width).alias("bucket_start"))
    return runner.start(tagged.writeStream.format("parquet").option("path", f"{out}/buckets"),
                        _cp(out), trigger)


# Several aggregate queries over one source.

def concurrent_counts(feed: DataFrame, out: str, trigger=None) -> list[StreamingQuery]:
    """Three queries over one feed, each with its own sink and checkpoint:
    location pings per store, checkouts per store and rejected lines per
    reason, each kept as a ``Snapshot``."""
    classified = decode.classify_feed(feed)
    specs = {
        "pings": decode.take_route(classified, "location", {"store_id": "p_store_id"})
        .groupBy("store_id").agg(F.count(F.lit(1)).alias("pings")),
        "checkouts": decode.take_route(classified, "checkout", {"store_id": "c_store_id"})
        .groupBy("store_id").agg(F.count(F.lit(1)).alias("checkouts")),
        "rejects": decode.take_route(classified, "reject", {"reason": "reason"})
        .groupBy("reason").agg(F.count(F.lit(1)).alias("lines")),
    }
    queries = []
    for name, df in specs.items():
        def write(batch: DataFrame, batch_id: int, snapshot=Snapshot(feed.sparkSession, f"{out}/{name}")) -> None:
            snapshot.publish(batch)

        writer = df.writeStream.outputMode("complete").foreachBatch(write)
        queries.append(runner.start(writer, _cp(out, f"_checkpoint_{name}"), trigger))
    return queries


# Replays of already-seen events.

EVENT_LOG = T.StructType([T.StructField("event_id", T.StringType()),
                          T.StructField("seq", T.LongType()),
                          T.StructField("batch_id", T.LongType())])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or no rows when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def log_event_ids(feed: DataFrame, out: str, trigger=None) -> StreamingQuery:
    """Append the event id and ``seq`` of every v2 ping to a log, one folder a
    batch.  A batch reads nothing of earlier ones, so its cost does not grow
    with the history."""
    pings = decode.decode_pings(feed).where(
        (F.col("wire_format") == "v2") & F.col("event_id").isNotNull()).select("event_id", "seq")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, f"{out}/history", batch_id)

    return runner.start(pings.writeStream.foreachBatch(write), _cp(out), trigger)


def read_replays(spark: SparkSession, out: str) -> DataFrame:
    """Every logged ping whose event id also came with a smaller ``seq``, in
    whatever batch: ``seq, event_id, first_seq``.  One row per replayed ping,
    never one per pair of copies."""
    log = read_or_empty(spark, f"{out}/history", EVENT_LOG).select("event_id", "seq")
    first = (log.groupBy("event_id").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("_last"))
             .where("first_seq < _last").drop("_last"))
    return (log.join(first, "event_id").where("seq != first_seq")
            .select("seq", "event_id", "first_seq"))


# Values of one stream absent from the same batch of another.

def subtract_batches(left: DataFrame, right: DataFrame, out: str, key: str = "value",
                     trigger=None) -> StreamingQuery:
    """For each micro-batch, the ``left`` rows whose value does not occur in
    the same batch of ``right``; surviving duplicates stay.

    The two streams are tagged and unioned into one query, so both sides of
    a batch come from the same trigger; the anti join runs inside
    ``foreachBatch`` (a stream cannot be the right side of an anti join).
    """
    tagged = (left.select(F.col(key).alias("value"), F.lit("left").alias("_side"))
              .unionByName(right.select(F.col(key).alias("value"), F.lit("right").alias("_side"))))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            keep = tables.subtract_values(batch.where(F.col("_side") == "left").drop("_side"),
                                          batch.where(F.col("_side") == "right").drop("_side"))
            write_batch_folder(keep, f"{out}/kept", batch_id)
        finally:
            batch.unpersist()

    return runner.start(tagged.writeStream.foreachBatch(write), _cp(out), trigger)

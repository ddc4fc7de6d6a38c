"""Streaming jobs over the stored tables read as streams.

Each job starts its pipeline on a file stream of the table, runs it until
the available data is processed (``availableNow``), and returns the
pipeline's output read back from storage.  Outputs and checkpoints go to a
fresh folder under ``spark.checkpoint.dir``.  In production the same
pipelines run with a processing-time trigger on a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.plans.common import Inputs
from aislewise.session import job_folder
from aislewise.sinks.versions import Snapshot
from aislewise.sources.tables import read_table_stream
from aislewise.streaming import pipelines as P
from aislewise.streaming.offers import MissedSaleOffers
from aislewise.streaming.runner import use_rocksdb_state
from aislewise.streaming.store_profile import StorePeriods, StoreProfile


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    Inputs(spark, data_dir)
    return read_table_stream(spark, data_dir, name)


def ping_archive_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive decoded feed pings as JSON by event date; read it back."""
    out = job_folder(spark, "ping_archive_by_date")
    P.archive_pings_by_date(_stream(spark, data_dir, "store_events"), out).awaitTermination()
    return P.read_ping_archive(spark, out)


def ping_batch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each micro-batch of decoded pings to its own folder; read all back."""
    out = job_folder(spark, "ping_batch_export")
    P.export_ping_batches(_stream(spark, data_dir, "store_events"), out).awaitTermination()
    return P.read_ping_batches(spark, out)


def rack_stream_static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the ping stream with each rack's store from the static racks."""
    out = job_folder(spark, "rack_stream_static_join")
    racks = Inputs(spark, data_dir).table("racks")
    P.join_racks(_stream(spark, data_dir, "store_events"), racks, out).awaitTermination()
    return spark.read.parquet(f"{out}/joined")


def footfall_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily category footfall of the feed as a file snapshot."""
    out = job_folder(spark, "footfall_snapshot_files")
    use_rocksdb_state(spark)
    dim = Inputs(spark, data_dir).dim()
    P.footfall_snapshot(_stream(spark, data_dir, "store_events"), dim, out).awaitTermination()
    return Snapshot(spark, f"{out}/snapshot").read()


def store_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the store profile tables current from the v2 feed; return the
    category profile summary."""
    out = job_folder(spark, "store_profile_stream")
    profile = StoreProfile(spark, out, Inputs(spark, data_dir).dim())
    profile.start(_stream(spark, data_dir, "store_events")).awaitTermination()
    return profile.profile()


def store_periods_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily category tables and the daily, monthly and yearly visitor
    tables current from the v2 feed; return them all in one."""
    out = job_folder(spark, "store_periods_stream")
    periods = StorePeriods(spark, out, Inputs(spark, data_dir).dim())
    periods.start(_stream(spark, data_dir, "store_events")).awaitTermination()
    return periods.tables()


def missed_sale_offers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer shoppers of the feed what they looked at but didn't buy that day;
    return the offers that stand."""
    out = job_folder(spark, "missed_sale_offers_stream")
    use_rocksdb_state(spark)
    offers = MissedSaleOffers(spark, out, Inputs(spark, data_dir).dim())
    offers.start(_stream(spark, data_dir, "store_events")).awaitTermination()
    return offers.missed_sales()


def v1_daily_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep daily rack footfall and product line counts current from the v1 feed."""
    from aislewise.streaming.daily_counts import V1DailyCounts

    out = job_folder(spark, "v1_daily_counts_stream")
    counts = V1DailyCounts(spark, out)
    counts.start(_stream(spark, data_dir, "store_events")).awaitTermination()
    return counts.summary()


def beacon_calendar_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the beacon stream into a calendar-tagged ping history."""
    out = job_folder(spark, "beacon_calendar_stream")
    P.beacon_calendar(_stream(spark, data_dir, "beacon_lines"), out).awaitTermination()
    return spark.read.parquet(f"{out}/history").select(*P.BEACON_HISTORY_COLUMNS)


def allergen_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise allergen alerts from the cart stream through the outbox."""
    out = job_folder(spark, "allergen_alert_stream")
    use_rocksdb_state(spark)
    allergens = Inputs(spark, data_dir).table("allergens")
    P.allergen_alerts(_stream(spark, data_dir, "cart_lines"), allergens, out).awaitTermination()
    return P.read_or_empty(spark, f"{out}/outbox", P.ALERT_SCHEMA).select(
        "alert_id", "user_id", "product_id", "message")


def user_ping_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rack-ping counts per shopper from the v1 feed, published as a table."""
    out = job_folder(spark, "user_ping_counts_stream")
    table = "live_user_ping_counts"
    P.publish_user_ping_counts(_stream(spark, data_dir, "store_events"), table, out).awaitTermination()
    spark.catalog.refreshTable(table)
    return spark.table(table)


def user_checkout_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live checkout counts per shopper from the v1 feed, published as a table."""
    out = job_folder(spark, "user_checkout_counts_stream")
    table = "live_user_checkout_counts"
    P.publish_user_checkout_counts(_stream(spark, data_dir, "store_events"), table, out).awaitTermination()
    spark.catalog.refreshTable(table)
    return spark.table(table)


def running_invoice_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running largest and smallest invoice amount per store."""
    out = job_folder(spark, "running_invoice_extrema")
    P.running_extrema(_stream(spark, data_dir, "checkout_log"), out).awaitTermination()
    return P.read_extrema(spark, out).select(
        "store_id", F.col("max_value").alias("max_invoice"), F.col("min_value").alias("min_invoice"))


def concurrent_store_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three concurrent aggregate queries over one feed; returns pings and
    checkouts per store from their two snapshots."""
    out = job_folder(spark, "concurrent_store_streams")
    queries = P.concurrent_counts(_stream(spark, data_dir, "store_events"), out)
    for q in queries:
        q.awaitTermination()
    pings, checkouts = (Snapshot(spark, f"{out}/{name}").read() for name in ("pings", "checkouts"))
    return (pings.join(checkouts, "store_id", "full")
            .select("store_id", F.coalesce("pings", F.lit(0)).alias("pings"),
                    F.coalesce("checkouts", F.lit(0)).alias("checkouts")))


def sliding_ping_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per 3-second window every 2 seconds, by event time."""
    out = job_folder(spark, "sliding_ping_count")
    use_rocksdb_state(spark)
    P.sliding_counts(_stream(spark, data_dir, "ping_log"), out).awaitTermination()
    return P.read_running_counts(spark, out, ["window_start", "window_end"])


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word count over the stream of document texts."""
    out = job_folder(spark, "stream_word_count")
    use_rocksdb_state(spark)
    P.running_word_counts(_stream(spark, data_dir, "documents"), out).awaitTermination()
    return P.read_running_counts(spark, out, ["word"])


def ping_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each streamed ping with its 30-second time bucket."""
    out = job_folder(spark, "ping_time_buckets")
    P.tag_time_buckets(_stream(spark, data_dir, "ping_log"), out).awaitTermination()
    return spark.read.parquet(f"{out}/buckets")


def replayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed v2 pings of the feed, each with the first seq of its event."""
    out = job_folder(spark, "replayed_events")
    P.log_event_ids(_stream(spark, data_dir, "store_events"), out).awaitTermination()
    return P.read_replays(spark, out)

"""Jobs over the raw feeds: routing and decoding of the JSON store feed,
quarantine of bad lines, delimited beacon and cart lines, and text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislewise.functions.text import tokenize
from aislewise.operators import decode
from aislewise.operators.history import StoreHistory
from aislewise.plans.common import Inputs
from aislewise.session import job_folder
from aislewise.sinks.catalog import save_table


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route of every feed line: location, checkout or reject."""
    return decode.route_events(Inputs(spark, data_dir).feed)


def decode_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical pings of every valid location line of the feed."""
    return decode.decode_pings(Inputs(spark, data_dir).feed)


def decode_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical checkouts of every valid checkout line of the feed."""
    return decode.decode_checkouts(Inputs(spark, data_dir).feed)


def v1_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cart element of v1 checkouts in the feed."""
    return decode.v1_cart_items(decode.decode_checkouts(Inputs(spark, data_dir).feed))


def quarantine_rejects(feed: DataFrame, path: str) -> None:
    """Write every rejected line with its reason to the quarantine table."""
    decode.reject_lines(feed).write.mode("overwrite").parquet(path)


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad feed lines and return the quarantine table."""
    path = f"{job_folder(spark, 'reject_quarantine')}/quarantine"
    quarantine_rejects(Inputs(spark, data_dir).feed, path)
    return spark.read.parquet(path)


# The record type decoded by ``decode_json_records``: the v2 envelope of a
# feed line, with its body kept as text.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("eventType", T.StringType()),
    T.StructField("event", T.StringType()),
])


def decode_json_records(spark: SparkSession, data_dir: str,
                        schema: T.StructType = ENVELOPE_SCHEMA) -> DataFrame:
    """Feed lines decoded by a caller-given record schema."""
    return decode.decode_json_records(Inputs(spark, data_dir).feed, schema, keep=("seq",))


def infer_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines read as JSON with a schema inferred from the data.

    Each line is parsed into a ``variant`` (``record``, null when it is not
    JSON); the schema of all records is merged by a distributed aggregate and
    attached as ``inferred_schema``.  Keys stay case-sensitive, so keys that
    differ only in case (as in the feed) remain distinct fields.
    """
    feed = Inputs(spark, data_dir).feed
    record = F.try_parse_json("value")
    schema = feed.select(F.schema_of_variant_agg(record)).first()[0]
    return feed.select("seq", record.alias("record"), F.lit(schema).alias("inferred_schema"))


def beacon_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited beacon lines as pings with a lenient clock."""
    return decode.beacon_pings(Inputs(spark, data_dir).table("beacon_lines"))


def cart_table_roundtrip(spark: SparkSession, data_dir: str,
                         table_name: str = "cart_line_fields") -> DataFrame:
    """Parse cart lines, save them as a named catalog table and read the
    table back by name with SQL."""
    rows = decode.cart_table_rows(Inputs(spark, data_dir).table("cart_lines"))
    path = f"{job_folder(spark, 'cart_table_roundtrip')}/{table_name}"
    save_table(rows, table_name, path=path)
    return spark.sql(f"SELECT line_no, user_id, product_id, product_name, category_id "
                     f"FROM {table_name}")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated, case-sensitive token of the
    document texts."""
    docs = Inputs(spark, data_dir).table("documents").select("text")
    return tokenize(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def store_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored history from the raw feed in a fresh folder and return
    the report of each store day."""
    history = StoreHistory(spark, job_folder(spark, "store_history_rebuild"))
    return history.rebuild(Inputs(spark, data_dir).feed)

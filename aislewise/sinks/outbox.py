"""Alert outbox: durable alert messages in place of a message broker.

An alert is one row ``alert_id, user_id, product_id, message``.  The id is a
SHA-256 of the JSON-encoded pair, so equal pairs always get the same id and
different pairs different ids (JSON escaping keeps the encoding one-to-one).
Consumers read the outbox folder; writers key each write by batch id, so a
replayed batch rewrites its own file set instead of adding duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sinks.files import write_batch_folder
from aislewise.sinks.versions import finished

# Text between the shopper and the product in an alert message.
ALERT_TAG = "Allergen"


def alert_rows(pairs: DataFrame) -> DataFrame:
    """``user_id, product_id`` pairs as alert rows."""
    pair = F.to_json(F.struct(F.col("user_id").alias("u"), F.col("product_id").alias("p")))
    return pairs.select(
        F.sha2(pair, 256).alias("alert_id"), "user_id", "product_id",
        F.concat_ws(",", F.col("user_id"), F.lit(ALERT_TAG), F.col("product_id")).alias("message"))


ALERTS = "alert_id string, user_id string, product_id string, message string"


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts of an outbox; a run that broke off has added none."""
    folders = [f"{path}/batch_id={n}" for n in finished(spark, path, "batch_id")]
    return spark.read.schema(ALERTS).parquet(*folders) if folders else spark.createDataFrame([], ALERTS)


def send_new_alerts(pairs: DataFrame, path: str) -> None:
    """Add an alert for each ``user_id, product_id`` pair that the outbox at
    ``path`` doesn't hold yet.  One writer at a time; a repeated run adds nothing."""
    spark = pairs.sparkSession
    runs = finished(spark, path, "batch_id")
    new = alert_rows(pairs.select("user_id", "product_id").distinct()).join(
        read_alerts(spark, path).select("alert_id"), "alert_id", "left_anti")
    write_batch_folder(new, path, runs[-1] + 1 if runs else 0)

"""Relational sinks over JDBC, safe to repeat.

Fact appends carry the id of the writing batch.  A rerun first removes that
batch's rows (through the database, by batch id) and then appends, so a
replayed batch leaves the table unchanged.  Summaries are never overwritten
in place: the new summary is written to a staging table and swapped in by
renaming, so a job never overwrites a table it is reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _execute(spark: SparkSession, url: str, statement: str, properties: dict) -> None:
    """Run one DDL or DML statement on the database.

    The statement is given to the JDBC reader as its session-init statement,
    which the driver runs once when it opens the single connection of a
    one-row probe query.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("query", "SELECT 1 AS probe")
              .option("sessionInitStatement", statement))
    for k, v in properties.items():
        reader = reader.option(k, v)
    reader.load().collect()


def _execute_if_exists(spark: SparkSession, url: str, statement: str, properties: dict) -> None:
    """Run a statement on a table that may not exist yet; other failures are
    raised."""
    try:
        _execute(spark, url, statement, properties)
    except Exception as error:
        text = str(error).lower()
        if not any(m in text for m in ("does not exist", "doesn't exist", "no such table",
                                       "not found", "unknown table")):
            raise


def append_batch(spark: SparkSession, df: DataFrame, url: str, table: str, batch_id: int,
                 properties: dict, batch_col: str = "batch_id") -> None:
    """Append one batch of facts, replacing any rows an earlier attempt of
    the same batch wrote."""
    _execute_if_exists(spark, url, f"DELETE FROM {table} WHERE {batch_col} = {int(batch_id)}",
                       properties)
    (df.withColumn(batch_col, F.lit(batch_id).cast("long"))
     .write.mode("append").jdbc(url, table, properties=properties))


def replace_summary(spark: SparkSession, df: DataFrame, url: str, table: str,
                    properties: dict) -> None:
    """Write a summary to ``<table>_staging`` and swap it in by renaming."""
    staging, retired = f"{table}_staging", f"{table}_retired"
    df.write.mode("overwrite").jdbc(url, staging, properties=properties)
    for s in (f"DROP TABLE {retired}", f"ALTER TABLE {table} RENAME TO {retired}"):
        _execute_if_exists(spark, url, s, properties)
    _execute(spark, url, f"ALTER TABLE {staging} RENAME TO {table}", properties)

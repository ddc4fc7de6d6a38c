"""Starting streaming queries and waiting for them."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Run until the data available now is processed, then stop.
AVAILABLE_NOW = {"availableNow": True}

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a query with its own checkpoint folder."""
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    if name:
        w = w.queryName(name)
    return w.start()


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (spills to disk) rather than
    on the JVM heap.  Takes effect for queries started afterwards with a new
    checkpoint."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)

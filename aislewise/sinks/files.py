"""File sinks: appends, per-batch folders and partitioned tables.

Streaming writes go through ``foreachBatch``, which may replay a batch after
a failure.  Each helper here is safe to repeat: a batch writes into a folder
named by its batch id (never by the clock) with overwrite, so a replay
replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_batch_folder(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                       partition_by: list[str] | None = None) -> None:
    """Write one micro-batch into ``path/batch_id=<id>``, replacing it on replay."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(f"{path}/batch_id={batch_id}")


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite).

    Rows are rebalanced on the partition columns first: a small table partition
    becomes one file, and a large one is split over several tasks and files.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").format(fmt)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(path))

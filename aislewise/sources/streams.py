"""Unbounded sources of text lines.

Both forms give one row per line in a ``value`` column.  The file form
watches a folder for new files and is replayable from a checkpoint; the
socket form reads from a line server that someone else runs and is meant for
demonstrations, since a socket cannot replay after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def line_stream(spark: SparkSession, path: str | None = None, host: str | None = None,
                port: int | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new files under ``path``, or of a socket at ``host:port``."""
    if path is not None:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(path)
    if host is None or port is None:
        raise ValueError("give a folder path, or a host and port")
    return (spark.readStream.format("socket").option("host", host)
            .option("port", int(port)).load())

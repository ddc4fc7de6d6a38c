"""Reading the stored tables of a data folder, as batches or as streams.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Times are stored as UTC instants and read as Spark ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table; filters and column choices reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream, whether it is stored as one file or as
    a folder of part files.

    The path is a pattern that only this table's name matches, so files added
    to the table later are picked up as new micro-batches.
    """
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def read_folder_stream(spark: SparkSession, folder: str, schema,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over every Parquet file of a folder (one trigger per file
    when ``max_files_per_trigger`` is 1)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)

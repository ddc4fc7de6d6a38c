"""File sources: text lines, delimited text, CSV, JSON and whole files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislewise.functions.parse import field, split_fields


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: column ``value``."""
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, names: list[str],
                   trim: tuple[str, ...] = ()) -> DataFrame:
    """Text lines split at commas into nullable string columns by position.

    There is no quoting; extra fields are ignored and missing ones are null.
    Columns listed in ``trim`` lose surrounding spaces.
    """
    return delimited_columns(read_lines(spark, path), names, trim=trim)


def delimited_columns(lines: DataFrame, names: list[str], trim: tuple[str, ...] = (),
                      value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Split a ``value`` column into named string fields by position."""
    parts = split_fields(F.col(value_col))
    cols = [F.col(k) for k in keep]
    for i, name in enumerate(names, start=1):
        c = field(parts, i)
        cols.append((F.trim(c) if name in trim else c).alias(name))
    return lines.select(*cols)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row and inferred column types (for ad hoc files)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with an inferred schema; a missing field is null."""
    return spark.read.json(path)


def read_json_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Partitioned JSON read with a declared schema.

    Partition columns (``key=value`` folders) are recovered from the paths.
    Select columns by name afterwards: partition columns come last.
    """
    return spark.read.schema(schema).json(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its path and full content."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))

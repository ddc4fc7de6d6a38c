"""Relational sources over JDBC.

Dimension tables live in a relational database.  Large tables are read in
parallel by key range; connection details are always arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table; with a numeric partition column and bounds the read is
    split into ``num_partitions`` parallel range queries."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column,
                               lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=num_partitions or 1, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest key, computed by the database, for range reads."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)

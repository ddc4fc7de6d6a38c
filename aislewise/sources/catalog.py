"""Catalog tables and SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A saved table, by name."""
    return spark.table(name)


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, sql: str,
                  cache: bool = False) -> DataFrame:
    """Register ``df`` as a temporary view (optionally cached) and run SQL on it.

    Works for batch and streaming DataFrames alike.
    """
    df.createOrReplaceTempView(view)
    if cache and not df.isStreaming:
        spark.catalog.cacheTable(view)
    return spark.sql(sql)

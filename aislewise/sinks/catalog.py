"""Catalog tables: saved tables that later jobs and SQL read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_table(df: DataFrame, name: str, fmt: str | None = None, path: str | None = None,
               mode: str = "overwrite") -> None:
    """Save ``df`` as a catalog table in the default format or ``fmt``
    (for example ``csv``); with ``path`` the table's files live there."""
    w = df.write.mode(mode)
    if fmt:
        w = w.format(fmt)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the catalog table ``name`` show the Parquet files at ``path``.  Only
    the catalog entry changes, so readers find the old rows or the new ones."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

"""Shared inputs of the jobs: the stored tables of one data folder.

Every job is a function ``(spark, data_dir) -> DataFrame``.  It pins the
session time zone to UTC (calendar fields are defined in UTC) and reads only
the tables and columns it needs, so Parquet column pruning and filter
pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import enrich
from aislewise.session import use_utc
from aislewise.sources.tables import read_table

# Item fields of categorised order lines, and the narrower set that the
# sale and revenue measures need.
LINE_FIELDS = ("product_id", "category_id", "quantity", "unit_price", "discount")
MEASURE_FIELDS = ("category_id", "quantity", "unit_price")


class Inputs:
    """Lazily read tables of a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def pings(self) -> DataFrame:
        return self.table("ping_log")

    @property
    def checkouts(self) -> DataFrame:
        return self.table("checkout_log")

    @property
    def feed(self) -> DataFrame:
        return self.table("store_events")

    def dim(self) -> DataFrame:
        """Rack-to-category dimension."""
        return enrich.rack_category_dim(self.table("racks"), self.table("categories"))

    def order_lines(self, fields: tuple[str, ...] = enrich.ITEM_FIELDS) -> DataFrame:
        return enrich.order_lines(self.checkouts, fields)

    def ping_categories(self) -> DataFrame:
        return enrich.ping_categories(self.pings, self.dim())

    def line_categories(self, fields: tuple[str, ...] = LINE_FIELDS) -> DataFrame:
        """Order lines of known categories; ``fields`` names the item
        fields to read (category_id is always read)."""
        fields = tuple(dict.fromkeys(("category_id", *fields)))
        return enrich.line_categories(self.order_lines(fields), self.dim())

    def indicator_lines(self) -> DataFrame:
        return enrich.indicator_purchases(self.order_lines(("product_id", "quantity")),
                                          self.table("indicators"))

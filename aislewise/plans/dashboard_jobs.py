"""Dashboard jobs: trends, funnel, timeline, conversion and payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import dashboard, enrich
from aislewise.plans.common import MEASURE_FIELDS, Inputs
from aislewise.session import job_folder


def trend_top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three categories by revenue per store and period."""
    return dashboard.trend_top_sales(Inputs(spark, data_dir).line_categories(MEASURE_FIELDS))


def trend_top_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three categories by footfall per store and period."""
    return dashboard.trend_top_footfall(Inputs(spark, data_dir).ping_categories())


def footfall_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, interested, converted and failed per store and period."""
    i = Inputs(spark, data_dir)
    return dashboard.footfall_funnel(i.pings, i.checkouts, i.dim())


def sales_footfall_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and new and returning visitors per store, with shares
    of the month."""
    i = Inputs(spark, data_dir)
    return dashboard.sales_footfall_timeline(i.pings, i.line_categories(MEASURE_FIELDS))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, visitors and conversion per store, period and category."""
    i = Inputs(spark, data_dir)
    return dashboard.category_conversion(i.ping_categories(),
                                         i.line_categories(MEASURE_FIELDS))


def dashboard_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dashboard reports as JSON documents per store, period and report.

    Both logs are first reduced to daily tables, which all reports share.
    """
    i = Inputs(spark, data_dir)
    folder = job_folder(spark, "dashboard")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    pings = stored("pings", dashboard.daily_pings(i.pings))
    sales = stored("sales", dashboard.daily_sales(i.checkouts))
    pc, lc = enrich.ping_categories(pings, i.dim()), enrich.line_categories(sales, i.dim())
    return dashboard.dashboard_payloads(
        dashboard.trend_top_sales(lc), dashboard.trend_top_footfall(pc),
        dashboard.footfall_funnel(pings, sales, i.dim()),
        dashboard.sales_footfall_timeline(pings, lc),
        dashboard.category_conversion(pc, lc))

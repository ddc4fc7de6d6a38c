"""Jobs that estimate at scale, and the conversion propensity model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import approx, forecast, propensity, recommend, returns
from aislewise.plans.common import Inputs
from aislewise.session import checkpoint_root


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footfall and estimated distinct shoppers per store and day."""
    return approx.approx_daily_visitors(Inputs(spark, data_dir).pings)


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and estimated median and 90th-percentile dwell per store."""
    return approx.approx_dwell_quantiles(Inputs(spark, data_dir).pings)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products by order lines per store and month."""
    return approx.approx_top_products(Inputs(spark, data_dir).order_lines(("product_id",)))


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits scored with the learnt probability of ending in a checkout."""
    i = Inputs(spark, data_dir)
    checkpoint_root(spark)
    # The model passes over the visits many times: compute them once and cut
    # the lineage with a reliable checkpoint in the shared folder.
    visits = propensity.visit_features(i.pings, i.dim(), i.checkouts).checkpoint()
    return propensity.train_and_score(visits)


def footfall_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily footfall of each store for the next four weeks, and a test of the
    forecast on the last four."""
    checkpoint_root(spark)
    # The fit passes over the daily counts many times.
    daily = forecast.daily_footfall(Inputs(spark, data_dir).pings).checkpoint()
    return forecast.footfall_forecast(daily)


def return_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each shopper is to come back within four weeks, and a test of
    the scores on the last four."""
    checkpoint_root(spark)
    return returns.return_propensity(Inputs(spark, data_dir).pings)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each shopper that they have not bought yet."""
    checkpoint_root(spark)
    lines = Inputs(spark, data_dir).order_lines(("product_id",))
    return recommend.product_recommendations(recommend.purchases(lines))

"""Jobs over shoppers: visit facts, new and repeat visitors, counts, dwell
and checkout spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import movement, profiles, shoppers
from aislewise.plans.common import Inputs
from aislewise.session import checkpoint_root, job_folder
from aislewise.sources.catalog import sql_over_view


def visit_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One visit fact with calendar fields per stored ping."""
    return shoppers.visit_facts(Inputs(spark, data_dir).pings)


def visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """New or repeat label per shopper, store and UTC day."""
    return shoppers.visitors(Inputs(spark, data_dir).pings, "day")


def visitors_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """New or repeat label per shopper, store and month."""
    return shoppers.visitors(Inputs(spark, data_dir).pings, "month")


def visitors_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """New or repeat label per shopper, store and year."""
    return shoppers.visitors(Inputs(spark, data_dir).pings, "year")


def visitors_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """New or repeat label per shopper, store and exact timestamp."""
    return shoppers.visitors(Inputs(spark, data_dir).pings, "time")


def user_ping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rack pings per shopper and organisation over all history."""
    return shoppers.user_ping_counts(Inputs(spark, data_dir).pings)


def user_checkout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts per shopper and organisation over all history."""
    return shoppers.user_checkout_counts(Inputs(spark, data_dir).checkouts)


def user_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per shopper over all stores and history."""
    return shoppers.user_footfall(Inputs(spark, data_dir).pings)


def user_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last ping per shopper and the span in milliseconds."""
    return shoppers.user_dwell(Inputs(spark, data_dir).pings)


def user_rack_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last ping per shopper and rack and the span in milliseconds."""
    return shoppers.user_dwell(Inputs(spark, data_dir).pings, by_rack=True)


def user_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last checkout per shopper, with the span in calendar days
    and in seconds, answered in SQL over a cached view."""
    checkouts = Inputs(spark, data_dir).checkouts.select("user_id", "ts")
    return sql_over_view(spark, checkouts, "checkout_times",
                         shoppers.USER_SPAN_SQL.format(view="checkout_times"), cache=True)


def store_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's visits to a store, split by 30 minutes of silence,
    with first and last ping, ping count and dwell."""
    return shoppers.visit_sessions(Inputs(spark, data_dir).pings)


def category_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time spent and shoppers per store, day and category."""
    i = Inputs(spark, data_dir)
    return shoppers.category_dwell(i.pings, i.dim())


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers first seen in a month who come back in each later month."""
    return shoppers.visitor_retention(Inputs(spark, data_dir).pings)


def rack_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from rack to rack within visits, for the store layout."""
    i = Inputs(spark, data_dir)
    return movement.rack_moves(i.pings, i.table("racks"))


def rack_to_till_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines traced back to a ping at their rack, and the time between."""
    i = Inputs(spark, data_dir)
    return movement.rack_to_till_time(i.line_categories(("category_id",)), i.pings, i.dim())


def store_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most shoppers in a store at one time, per day."""
    return movement.peak_occupancy(Inputs(spark, data_dir).pings)


def shopper_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per shopper from all pings and checkouts."""
    i = Inputs(spark, data_dir)
    return profiles.shopper_profiles(i.pings, i.checkouts, i.line_categories(("category_id",)), i.indicator_lines())


def dormant_shopper_erasure(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Write the logs without shoppers not seen for ``days`` to a fresh folder
    and report per store what was erased."""
    i = Inputs(spark, data_dir)
    checkpoint_root(spark)
    erasure = profiles.LogErasure(spark, job_folder(spark, "dormant_shopper_erasure"))
    return erasure.erase(i.pings, i.checkouts, days)

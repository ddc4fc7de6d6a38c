"""Jobs over the stored ping and checkout logs: enrichment, category metrics,
store and rack activity, and per-day reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import baskets, footfall, quality, tables
from aislewise.plans.common import MEASURE_FIELDS, Inputs

# Report date used when a caller names none.
DEFAULT_AS_OF = dt.date(2024, 3, 15)


def rack_category_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category with the rack and store that hold it."""
    return Inputs(spark, data_dir).dim()


def ping_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pings with the categories on the pinged rack."""
    return Inputs(spark, data_dir).ping_categories()


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored checkouts flattened to one row per order line."""
    return Inputs(spark, data_dir).order_lines()


def line_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their category name; unknown categories dropped."""
    return Inputs(spark, data_dir).line_categories()


def category_footfall_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per store, UTC day and category: the flagship footfall table."""
    return footfall.category_footfall_daily(Inputs(spark, data_dir).ping_categories())


def category_footfall_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per store, exact timestamp and category."""
    return footfall.category_footfall_by_time(Inputs(spark, data_dir).ping_categories())


def category_sale_count_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per store, UTC day and category."""
    return footfall.category_sale_count_daily(
        Inputs(spark, data_dir).line_categories(MEASURE_FIELDS))


def category_sale_count_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per store, exact order time and category."""
    return footfall.category_sale_count_by_time(
        Inputs(spark, data_dir).line_categories(MEASURE_FIELDS))


def category_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue per store, UTC day and category."""
    return footfall.category_revenue_daily(
        Inputs(spark, data_dir).line_categories(MEASURE_FIELDS))


def category_revenue_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue per store, exact order time and category."""
    return footfall.category_revenue_by_time(
        Inputs(spark, data_dir).line_categories(MEASURE_FIELDS))


def store_footfall_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per store for the day, week, month and quarter grains."""
    return footfall.store_footfall_by_period(Inputs(spark, data_dir).pings)


def rack_footfall_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per store and rack for the day, week, month and quarter grains."""
    return footfall.rack_footfall_by_period(Inputs(spark, data_dir).pings)


def store_checkouts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts per store for the day, week, month and quarter grains."""
    return footfall.store_checkouts_by_period(Inputs(spark, data_dir).checkouts)


def rack_footfall_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per rack and UTC date across all stores."""
    return footfall.rack_footfall_daily(Inputs(spark, data_dir).pings)


def product_count_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per product and UTC date across all stores."""
    return footfall.product_count_daily(
        Inputs(spark, data_dir).order_lines(("product_id", "quantity")))


def store_footfall_on_day(spark: SparkSession, data_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Identified pings per store on one date."""
    return footfall.store_footfall_on_day(Inputs(spark, data_dir).pings, as_of)


def user_activity_on_day(spark: SparkSession, data_dir: str,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Pings per shopper and store on one date."""
    return footfall.user_activity_on_day(Inputs(spark, data_dir).pings, as_of)


def user_checkouts_on_day(spark: SparkSession, data_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Checkouts per shopper and store on one date."""
    return footfall.user_checkouts_on_day(Inputs(spark, data_dir).checkouts, as_of)


def category_sales_on_day(spark: SparkSession, data_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One date's order lines per store and item category."""
    return footfall.category_sales_on_day(
        Inputs(spark, data_dir).order_lines(("category_id",)), as_of)


def store_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily footfall, visitors, checkouts and revenue per store."""
    i = Inputs(spark, data_dir)
    return footfall.store_daily_kpis(i.pings, i.checkouts)


def distinct_ping_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ping log without exact repeats (replayed batches)."""
    return tables.distinct_rows(Inputs(spark, data_dir).pings)


def non_buyer_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings of shoppers who did not check out in that store that day."""
    i = Inputs(spark, data_dir)
    return tables.non_buyer_pings(i.pings, i.checkouts)


def earliest_ping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single earliest ping; ties by user then rack, nulls last."""
    order = [F.col("ts").asc(), F.col("user_id").asc_nulls_last(),
             F.col("rack_id").asc_nulls_last()]
    return tables.earliest(Inputs(spark, data_dir).pings, order, ["user_id", "rack_id", "ts"])


def top_racks_snapshot(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The n busiest racks of all time, by footfall then rack id."""
    counts = (Inputs(spark, data_dir).pings.where(F.col("rack_id").isNotNull())
              .groupBy("rack_id").agg(F.count(F.lit(1)).alias("footfall")))
    ranked = tables.top_n(counts, [F.col("footfall").desc(), F.col("rack_id").asc()], n)
    return ranked.select("rank", "rack_id", "footfall")


# The project's element-wise factor for invoice amounts.
INVOICE_FACTOR = 3


def tripled_invoice_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each checkout's invoice amount times the project's factor."""
    return tables.scale_column(Inputs(spark, data_dir).checkouts, "invoice_amount",
                               INVOICE_FACTOR, out="invoice_amount_x3", keep=("order_id",))


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields of every distinct ping time."""
    return tables.calendar_fields(Inputs(spark, data_dir).pings)


def legacy_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy calendar values of every distinct ping time."""
    return tables.legacy_calendar_fields(Inputs(spark, data_dir).pings)


def indicator_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of allergy-indicator products."""
    return Inputs(spark, data_dir).indicator_lines()


def ping_history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded feed pings appended to the stored ping history, by name."""
    from aislewise.operators import decode

    i = Inputs(spark, data_dir)
    cols = ["event_id", "user_id", "org_id", "store_id", "rack_id", "loc_event_type", "ts",
            "wire_format"]
    fresh = decode.decode_pings(i.feed).select(*cols)
    return tables.union_history(fresh, i.pings.select(*cols), tag_col="source")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-stored pings and checkouts per store and event date."""
    i = Inputs(spark, data_dir)
    return footfall.late_arrivals(i.pings, i.checkouts)


def invoice_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts whose invoice totals disagree with their lines."""
    return quality.invoice_mismatches(Inputs(spark, data_dir).checkouts)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories bought together in a store, with their lift over chance."""
    return baskets.category_affinity(Inputs(spark, data_dir).line_categories(("category_id",)))


def beacon_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Racks silent for a week or more of their store's open days."""
    i = Inputs(spark, data_dir)
    return quality.beacon_outages(i.pings, i.table("racks"))


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rack and category ids of the logs without a dimension row."""
    i = Inputs(spark, data_dir)
    lines = i.order_lines(("category_id", "quantity", "unit_price"))
    return quality.unmatched_ids(i.pings, lines, i.table("racks"), i.dim())

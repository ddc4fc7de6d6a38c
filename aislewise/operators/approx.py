"""Estimates at scale: distinct shoppers, dwell quantiles and top products.

Each estimate is a mergeable aggregate, so it is computed partially in every
task and merged after the shuffle; no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Log2 of the registers in a distinct-shopper sketch: a standard error of 0.65%,
# and exact counts for small groups, so every estimate stays within 5%.
VISITOR_SKETCH = 14
# Quantile sketch accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
TOP_PRODUCTS = 10


def approx_daily_visitors(pings: DataFrame, registers: int = VISITOR_SKETCH) -> DataFrame:
    """Exact footfall and estimated distinct shoppers per store and UTC day.
    The sketch takes no empty text, so ids get a letter in front."""
    return (pings.groupBy("store_id", F.to_date("ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("footfall"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), registers)),
                            F.lit(0)).cast("double").alias("visitors_est")))


def visit_dwell(pings: DataFrame) -> DataFrame:
    """One row per visit (non-null user, store, UTC date) with its dwell in
    seconds from first to last ping."""
    return (pings.where(F.col("user_id").isNotNull())
            .groupBy("store_id", F.to_date("ts").alias("date"), "user_id")
            .agg((F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))).alias("dwell_s")))


def approx_dwell_quantiles(pings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Visits per store and estimated median and 90th percentile of dwell.

    The quantile sketch returns values that occur in the data, with rank
    error at most ``visits / accuracy``.
    """
    q = F.percentile_approx("dwell_s", [0.5, 0.9], accuracy)
    return (visit_dwell(pings).groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
            .select("store_id", "visits", F.col("_q")[0].cast("double").alias("p50_s"),
                    F.col("_q")[1].cast("double").alias("p90_s")))


def approx_top_products(lines: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The k most-sold products (by line count) per store and month.

    Counts per store, month and product are one partial aggregation, which is
    exact and as cheap as a sketch here, so ``count_est`` carries no error.
    The per-group limit runs as a window group limit: each task keeps only
    its top k per store-month before the final ranking.
    """
    counts = (lines.where(F.col("product_id").isNotNull())
              .groupBy("store_id", F.year("ts").alias("year"), F.month("ts").alias("month"),
                       "product_id")
              .agg(F.count(F.lit(1)).alias("count_est")))
    w = Window.partitionBy("store_id", "year", "month").orderBy(F.col("count_est").desc(),
                                                               F.col("product_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("store_id", "year", "month", "rank", "product_id", "count_est"))

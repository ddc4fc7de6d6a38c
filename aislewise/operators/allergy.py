"""Purchase profiles and allergy detection.

Indicator products (inhalers, antihistamines and the like) suggest an allergy
when bought repeatedly.  A shopper is flagged once they have more than one
indicator line over all their orders; quantities play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aislewise.functions import calendar as cal
from aislewise.functions.parse import allergy_label
from aislewise.operators.enrich import product_semi_join


def user_purchase_profile(line_cats: DataFrame) -> DataFrame:
    """Categorised purchase lines with the UTC calendar day of the order."""
    return line_cats.select("user_id", "org_id", "store_id", "order_id", "product_id", "quantity",
                            "category_name", cal.day("ts").alias("day"),
                            cal.month("ts").alias("month"), cal.year("ts").alias("year"))


def allergy_order_counts(indicator_lines: DataFrame) -> DataFrame:
    """Indicator lines per user and order."""
    return (indicator_lines.where(F.col("user_id").isNotNull())
            .groupBy("user_id", "order_id").agg(F.count(F.lit(1)).alias("n")))


def allergy_verdict(order_counts: DataFrame) -> DataFrame:
    """Indicator lines per user with the verdict label."""
    return (order_counts.groupBy("user_id").agg(F.sum("n").cast("long").alias("purchased_count"))
            .withColumn("allergy", allergy_label("purchased_count")))


def user_allergens(indicator_lines: DataFrame, verdict: DataFrame) -> DataFrame:
    """Distinct indicator products bought by flagged users."""
    flagged = verdict.where(F.col("purchased_count") > 1).select("user_id")
    return (indicator_lines.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
            .select("user_id", "product_id")
            .join(flagged, "user_id", "left_semi")
            .distinct())


def allergy_detected(indicator_lines: DataFrame) -> DataFrame:
    """When each flagged user's allergy showed: the time of the second indicator
    line.  Each task keeps a user's first two lines, not all of them."""
    turn = F.row_number().over(Window.partitionBy("user_id").orderBy("ts"))
    return (indicator_lines.where(F.col("user_id").isNotNull()).select("user_id", "ts")
            .withColumn("turn", turn).where(F.col("turn") <= 2).where(F.col("turn") == 2)
            .select("user_id", F.col("ts").alias("detected_at")))


def later_allergen_lines(lines: DataFrame, detected: DataFrame, allergens: DataFrame) -> DataFrame:
    """Lines of listed allergens that a flagged user bought after detection."""
    bought = product_semi_join(lines, allergens).select("user_id", "ts", "product_id")
    return bought.join(detected, "user_id").where(F.col("ts") > F.col("detected_at"))


def allergy_follow_up(later_lines: DataFrame, detected: DataFrame) -> DataFrame:
    """Per flagged user, the allergen lines and products bought after detection."""
    bought = later_lines.groupBy("user_id").agg(
        F.count("*").alias("allergen_lines"), F.size(F.collect_set("product_id")).cast("long").alias("products"),
        F.max("ts").alias("last_ts"))
    return (detected.join(bought, "user_id", "left").fillna(0, ["allergen_lines", "products"])
            .select("user_id", "detected_at", "allergen_lines", "products", "last_ts"))

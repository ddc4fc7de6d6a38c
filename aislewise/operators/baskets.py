"""What is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_affinity(line_cats: DataFrame) -> DataFrame:
    """Pairs of categories that orders of a store hold together, with their lift
    over chance.

    An order holds a category once, however many lines it has of it.  Equal
    baskets are counted before pairs are formed, so the work depends on how many
    different baskets there are."""
    baskets = (line_cats.groupBy("store_id", "order_id")
               .agg(F.array_sort(F.collect_set("category_name")).alias("names"))
               .groupBy("store_id", "names").agg(F.count("*").alias("orders")))
    singles = (baskets.select("store_id", F.explode("names").alias("name"), "orders")
               .groupBy("store_id", "name").agg(F.sum("orders").alias("orders")))
    totals = baskets.groupBy("store_id").agg(F.sum("orders").alias("total"))
    later = F.slice("names", F.col("at") + 2, F.size("names"))
    both = (baskets.select("store_id", "names", "orders", F.posexplode("names").alias("at", "category_a"))
            .select("store_id", "category_a", F.explode(later).alias("category_b"), "orders")
            .groupBy("store_id", "category_a", "category_b").agg(F.sum("orders").alias("orders_both")))
    a, b = (singles.select("store_id", F.col("name").alias(f"category_{x}"), F.col("orders").alias(f"orders_{x}"))
            for x in "ab")
    lift = F.col("orders_both").cast("double") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (both.join(a, ["store_id", "category_a"]).join(b, ["store_id", "category_b"]).join(totals, "store_id")
            .select("store_id", "category_a", "category_b", "orders_both", "orders_a", "orders_b", lift.alias("lift")))

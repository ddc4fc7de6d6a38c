"""Products that a shopper has not bought yet but shoppers like them do.

Shoppers and products get vectors by alternating least squares on how often each
shopper bought each product; a product's score is the product of the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RANK = 10
ITERATIONS = 8
REGULARISATION = 0.1
CONFIDENCE = 20.0


def numbered(values: DataFrame, name: str) -> DataFrame:
    """The distinct values of a one-column table with a number from 0 as
    ``name``.  Ranges of values are counted first and numbered side by side, so
    no task sees them all; one count a range passes the driver."""
    key = values.columns[0]
    ranged = (values.where(F.col(key).isNotNull()).distinct().repartitionByRange(key)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    before, total = [], 0
    for part, n in ranged.groupBy("_part").count().orderBy("_part").collect():
        before.append((part, total))
        total += n
    starts = values.sparkSession.createDataFrame(before, "_part int, _start long")
    turn = F.row_number().over(Window.partitionBy("_part").orderBy(key)) - 1
    return (ranged.join(F.broadcast(starts), "_part")
            .select(key, (F.col("_start") + turn).cast("int").alias(name)))


def purchases(lines: DataFrame) -> DataFrame:
    """``user_id``, ``product_id`` and the number of orders with both."""
    return (lines.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
            .select("user_id", "product_id", "order_id").distinct()
            .groupBy("user_id", "product_id").agg(F.count("*").alias("orders")))


def product_recommendations(bought: DataFrame, most: int = 10, seed: int = 1) -> DataFrame:
    """The ``most`` products with the highest scores for each shopper among those
    not in ``bought`` (``user_id``, ``product_id``, ``orders``): ``user_id``,
    ``rank`` from 1, ``product_id``, ``score``.

    Shoppers are asked for in groups by how much they bought, so that each gets
    enough products beyond their own, and a few who bought a lot don't lengthen
    everyone's list.  An empty table gives no rows."""
    users, products = (numbered(bought.select(c), n) for c, n in (("user_id", "user"), ("product_id", "product")))
    known = bought.join(users, "user_id").join(products, "product_id").select("user", "product", "orders").checkpoint()
    sizes = known.groupBy("user").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("size")).checkpoint()
    groups = [r.size for r in sizes.select("size").distinct().orderBy("size").collect()]
    if not groups:
        return bought.select("user_id", F.lit(0).alias("rank"), "product_id", F.lit(0.0).alias("score"))
    model: ALSModel = ALS(rank=RANK, maxIter=ITERATIONS, regParam=REGULARISATION, alpha=CONFIDENCE, implicitPrefs=True,
                          userCol="user", itemCol="product", ratingCol="orders", seed=seed).fit(known)
    found = reduce(DataFrame.unionByName, [
        model.recommendForUserSubset(sizes.where(F.col("size") == size), most + 2 ** size) for size in groups])
    new = (found.select("user", F.explode("recommendations").alias("r"))
           .select("user", "r.product", F.col("r.rating").cast("double").alias("score"))
           .join(known, ["user", "product"], "left_anti"))
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "product"))
    return (new.withColumn("rank", place).where(F.col("rank") <= most)
            .join(users, "user").join(products, "product").select("user_id", "rank", "product_id", "score"))

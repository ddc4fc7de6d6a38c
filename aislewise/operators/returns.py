"""How likely each shopper is to come back within four weeks.

The days on which a shopper was seen are read from the end of several four-week
windows.  What was known by then (how often, how lately and for how long they
came) is learned against whether they came in the next window, by a logistic
regression over all those windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 28
#: Windows that a model learns from.
WINDOWS = 6
FEATURES = ["days", "recent_days", "lately_days", "recency", "tenure"]


def active_days(pings: DataFrame) -> DataFrame:
    """``user_id`` and ``date``, once for each UTC date a known shopper was seen on."""
    return pings.where(F.col("user_id").isNotNull()).select("user_id", F.to_date("ts").alias("date")).distinct()


def shopper_windows(days: DataFrame, last: dt.date) -> DataFrame:
    """Each shopper as known at the end of window 0 (``last``), 1 (four weeks
    earlier) and so on, with ``returned``: whether they came in the four weeks
    after it.  All features are logarithms, as most shoppers come a few times only."""
    windows = F.explode(F.sequence(F.lit(0), F.lit(WINDOWS + 1))).alias("window")
    age = F.date_diff(F.lit(last), "date") - F.col("window") * HORIZON
    known = F.col("age") >= 0

    def log_days(within: int) -> Column:
        return F.log1p(F.count_if(known & (F.col("age") < within)).cast("double"))

    return (days.select("user_id", "date", windows).select("user_id", "window", age.alias("age"))
            .where(F.col("age") >= -HORIZON).groupBy("window", "user_id")
            .agg(F.log1p(F.count_if(known).cast("double")).alias("days"), log_days(6 * HORIZON).alias("recent_days"),
                 log_days(2 * HORIZON).alias("lately_days"),
                 F.log1p(F.min(F.when(known, F.col("age"))).cast("double")).alias("recency"),
                 F.log1p(F.max(F.when(known, F.col("age"))).cast("double")).alias("tenure"),
                 F.bool_or(~known).alias("returned"))
            .where(F.col("recency").isNotNull()))


def _scored(windows: DataFrame, window: int) -> DataFrame:
    """Shoppers of one window with their ``score``, learned from the windows before it."""
    asked = windows.where(F.col("window") == window)
    known = windows.where(F.col("window").between(window + 1, window + WINDOWS))
    n, came = known.agg(F.count("*"), F.count_if("returned")).first()
    if came in (0, n):  # nothing to tell shoppers apart by
        return asked.withColumn("score", F.lit((came + 1) / (n + 2)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=1e-3).fit(
        vectors.transform(known.withColumn("_label", F.col("returned").cast("double"))))
    return model.transform(vectors.transform(asked)).withColumn("score", vector_to_array("probability")[1])


def return_propensity(pings: DataFrame) -> DataFrame:
    """``user_id``, ``kind``, ``returned`` and ``score`` of known shoppers.

    Kind "test" holds those seen before the last four weeks of ``pings``, scored
    from earlier days only, and whether they returned in those weeks.  Kind "future"
    scores every shopper for the four weeks to come.  Where no window before tells
    anything, all get one score: 0.5, or close to what all did.  An empty table
    gives no rows.
    """
    last = pings.agg(F.max(F.to_date("ts"))).first()[0]
    if last is None:
        return pings.select("user_id", F.lit("test").alias("kind"), F.lit(True).alias("returned"), F.lit(0.0).alias("score")).limit(0)
    windows = shopper_windows(active_days(pings), last).checkpoint()  # both models pass over it many times
    test = _scored(windows, 1).select("user_id", F.lit("test").alias("kind"), "returned", "score")
    future = _scored(windows, 0).select("user_id", F.lit("future").alias("kind"),
                                        F.lit(None).cast("boolean").alias("returned"), "score")
    return test.unionByName(future)

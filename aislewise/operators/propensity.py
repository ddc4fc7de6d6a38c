"""Conversion propensity: which store visits end in a checkout.

A visit is a shopper's pings in one store on one UTC day.  Its features
describe the visit (pings, racks and categories reached, dwell, time of day,
weekday, whether it went past the entrance); its label is whether the same
shopper checked out in that store that day.  A logistic regression (Spark
ML, trained in parallel over the partitions) learns from the earlier visits
and scores every visit with the probability of a checkout.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.enrich import small_side

FEATURES = ["pings", "racks", "categories", "dwell_s", "first_hour", "weekday",
            "past_entrance"]


def visit_features(pings: DataFrame, dim: DataFrame, checkouts: DataFrame) -> DataFrame:
    """One row per visit with its features and label."""
    cat_racks = small_side(dim.groupBy("rack_id").agg(F.count(F.lit(1)).alias("_cats")))
    p = (pings.where(F.col("user_id").isNotNull())
         .select("store_id", "user_id", "rack_id", "ts", F.to_date("ts").alias("date"))
         .join(cat_racks, "rack_id", "left"))
    visits = p.groupBy("store_id", "date", "user_id").agg(
        F.count(F.lit(1)).cast("double").alias("pings"),
        F.count_distinct("rack_id").cast("double").alias("racks"),
        F.sum(F.coalesce("_cats", F.lit(0))).cast("double").alias("categories"),
        (F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))).cast("double").alias("dwell_s"),
        F.hour(F.min("ts")).cast("double").alias("first_hour"),
        F.dayofweek(F.min("date")).cast("double").alias("weekday"),
        F.max(F.col("_cats").isNotNull()).cast("double").alias("past_entrance"))
    bought = (checkouts.where(F.col("user_id").isNotNull())
              .select("store_id", F.to_date("ts").alias("date"), "user_id").distinct()
              .withColumn("label", F.lit(1.0)))
    return (visits.join(bought, ["store_id", "date", "user_id"], "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0))))


def train_and_score(visits: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Fit on the visits before a time cut and score all visits.

    The cut is the ``train_fraction`` quantile of visit dates, so the model
    is judged on later visits it has not seen (``split`` says which).
    """
    day_num = F.unix_date("date")
    cut = visits.select(F.percentile_approx(day_num, train_fraction, 1000).alias("c")).first()["c"]
    data = visits.withColumn("split", F.when(day_num <= F.lit(cut), "train").otherwise("test"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    assembled = assembler.transform(data)
    train = assembled.where(F.col("split") == "train")
    scaler_model = scaler.fit(train)
    lr = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01)
    model = lr.fit(scaler_model.transform(train))
    scored = model.transform(scaler_model.transform(assembled))
    return scored.select("store_id", "date", "user_id", *FEATURES, "label", "split",
                         vector_to_array("probability")[1].alias("probability"))

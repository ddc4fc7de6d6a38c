"""Daily footfall forecasts per store.

A store's level is a weighted mean of its daily footfall in which a day counts
half as much as one ``half-life`` later, times the usual share of the weekday.
Several half-lives are tried on the last weeks that may be learned from, and each
store keeps the best.  All stores are fitted together in a few aggregations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 28
#: In days; the last one makes all days count alike.
HALF_LIVES = (14.0, 56.0, 224.0, 1e9)
#: A weekday's share is drawn towards 1 as if by this many average weeks.
USUAL_WEEKS = 26.0


def daily_footfall(pings: DataFrame) -> DataFrame:
    """Pings per store and date, 0 on dates without any between the first and
    the last date of all stores."""
    counts = (pings.where(F.col("store_id").isNotNull()).groupBy("store_id", F.to_date("ts").alias("date"))
              .agg(F.count("*").alias("actual")))
    first, last = counts.agg(F.min("date"), F.max("date")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    grid = counts.select("store_id").distinct().select("store_id", days.alias("date"))
    return grid.join(counts, ["store_id", "date"], "left").fillna(0, ["actual"])


def _fit(daily: DataFrame, last: dt.date) -> DataFrame:
    """``store_id``, ``half_life``, ``weekday`` and its expected footfall, from
    the days up to ``last``."""
    age = F.date_diff(F.lit(last), "date")
    known = (daily.where(F.col("date") <= F.lit(last))
             .withColumn("half_life", F.explode(F.array(*map(F.lit, HALF_LIVES))))
             .withColumn("weight", F.pow(F.lit(0.5), age / F.col("half_life"))))
    level = known.groupBy("store_id", "half_life").agg(
        (F.sum(F.col("actual") * F.col("weight")) / F.sum("weight")).alias("level"), F.avg("actual").alias("mean"))
    weekdays = daily.where(F.col("date") <= F.lit(last)).groupBy("store_id", F.weekday("date").alias("weekday")).agg(
        F.sum("actual").alias("sum"), F.count("*").alias("n"))
    share = F.coalesce(F.try_divide(F.col("sum") + USUAL_WEEKS * F.col("mean"),
                                    (F.col("n") + USUAL_WEEKS) * F.col("mean")), F.lit(1.0))
    return level.join(weekdays, "store_id").select(
        "store_id", "half_life", "weekday", (F.col("level") * share).alias("forecast"))


def footfall_forecast(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecasts of ``daily`` footfall (``store_id``, ``date``, ``actual``) for
    its last ``horizon`` dates, learned from earlier ones only (``kind`` "test"),
    and for as many dates after them ("future").  Weekdays missing from a very
    short history are forecast at 0.  An empty table gives no rows."""
    last = daily.agg(F.max("date")).first()[0]
    if last is None:
        return daily.select("store_id", "date", F.lit("test").alias("kind"), "actual", F.lit(0.0).alias("forecast"))
    weeks = dt.timedelta(days=horizon)
    weekday = F.weekday("date").alias("weekday")

    def judged(cut: dt.date) -> DataFrame:
        """Each store's half-life with the least squared error in the weeks after ``cut``."""
        asked = daily.where((F.col("date") > F.lit(cut)) & (F.col("date") <= F.lit(cut + weeks))).select("*", weekday)
        error = asked.join(_fit(daily, cut), ["store_id", "weekday"]).groupBy("store_id", "half_life").agg(
            F.avg(F.pow(F.col("forecast") - F.col("actual"), 2)).alias("error"))
        return error.groupBy("store_id").agg(F.max_by("half_life", F.struct(-F.col("error"), "half_life")).alias("half_life"))

    def forecast(cut: dt.date) -> DataFrame:
        best = judged(cut - weeks).withColumnRenamed("half_life", "best")
        return (_fit(daily, cut).join(best, "store_id", "left")
                .where(F.col("half_life") == F.coalesce("best", F.lit(HALF_LIVES[-1])))
                .select("store_id", "weekday", "forecast"))

    test = daily.where(F.col("date") > F.lit(last - weeks)).select("*", weekday, F.lit("test").alias("kind"))
    ahead = F.explode(F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + weeks)))
    future = (daily.select("store_id").distinct().select("store_id", ahead.alias("date"))
              .select("*", F.lit(None).cast("long").alias("actual"), weekday, F.lit("future").alias("kind")))
    rows = [days.join(forecast(cut), ["store_id", "weekday"], "left") for days, cut in ((test, last - weeks), (future, last))]
    return rows[0].unionByName(rows[1]).select("store_id", "date", "kind", "actual",
                                               F.coalesce("forecast", F.lit(0.0)).alias("forecast"))

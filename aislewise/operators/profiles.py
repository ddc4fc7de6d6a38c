"""One profile per shopper, and the erasure of shoppers long gone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.history import items_amount
from aislewise.sinks.versions import Snapshot


def _most(count: str, name: str):
    """The name with the largest count, the first in order if several."""
    return F.min(F.struct(-F.col(count), F.col(name).alias("name")))["name"]


def shopper_profiles(pings: DataFrame, checkouts: DataFrame, line_cats: DataFrame,
                     indicator_lines: DataFrame) -> DataFrame:
    """Activity, spending, favourite store and category, and allergy of every
    shopper in the logs.

    Each source is first reduced to one row per shopper in steps (day, store,
    shopper), so that a busy device is added up in many tasks; the rows of all
    sources are then merged in one aggregation."""
    def known(df: DataFrame) -> DataFrame:
        return df.where(F.col("user_id").isNotNull())

    first, last = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    visits = (known(pings).groupBy("user_id", "store_id", F.to_date("ts").alias("date"))
              .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
              .groupBy("user_id", "store_id").agg(F.count("*").alias("days"), first, last)
              .groupBy("user_id").agg(F.sum("days").alias("visit_days"), _most("days", "store_id").alias("favourite_store"),
                                      first, last))
    bought = (known(checkouts).select("user_id", "ts", items_amount("items").alias("amount")).groupBy("user_id")
              .agg(F.count("*").alias("checkouts"), F.sum("amount").alias("revenue"),
                   F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    liked = (known(line_cats).groupBy("user_id", "category_name").agg(F.count("*").alias("lines"))
             .groupBy("user_id").agg(_most("lines", "category_name").alias("favourite_category")))
    allergic = known(indicator_lines).groupBy("user_id").agg((F.count("*") > 1).alias("allergic"))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [visits, bought, liked, allergic])
    nothing = F.lit(0)
    return every.groupBy("user_id").agg(
        first, last, F.coalesce(F.max("visit_days"), nothing).alias("visit_days"),
        F.coalesce(F.max("checkouts"), nothing).alias("checkouts"),
        F.coalesce(F.max("revenue"), nothing).cast("decimal(38,2)").alias("revenue"),
        F.max("favourite_store").alias("favourite_store"), F.max("favourite_category").alias("favourite_category"),
        F.coalesce(F.max("allergic"), F.lit(False)).alias("allergic"))


class LogErasure:
    """The ping and checkout logs without shoppers who have not been seen for a
    while.  Both are replaced as a whole; readers keep the old ones until then."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.logs = {name: Snapshot(spark, f"{out_dir.rstrip('/')}/{name}") for name in ("pings", "checkouts")}

    def erase(self, pings: DataFrame, checkouts: DataFrame, days: int = 365) -> DataFrame:
        """Write both logs without shoppers whose every row is more than ``days``
        older than the latest of all, and report per store what was erased.

        Rows without a shopper stay.  Raises ``ValueError`` if an erased shopper
        is left in a new log.  Run on the new logs, it erases nothing more."""
        sources = {"pings": pings, "checkouts": checkouts}
        both = pings.select("user_id", "ts").unionByName(checkouts.select("user_id", "ts"))
        cutoff = F.lit(both.agg(F.max("ts") - F.make_dt_interval(F.lit(days))).first()[0]).cast("timestamp")
        gone = (both.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("ts").alias("seen"))
                .where(F.col("seen") < cutoff).select("user_id").checkpoint())
        for name, rows in sources.items():
            self.logs[name].publish(rows.join(gone, "user_id", "left_anti").select(rows.columns))
            if not self.logs[name].read().join(gone, "user_id", "left_semi").isEmpty():
                raise ValueError(f"erased shoppers are left in {name}")
        marked = gone.withColumn("erased", F.lit(True))
        # One row per store, shopper and log before shoppers are matched.
        counts = [rows.groupBy("store_id", "user_id").agg(F.count("*").alias(name)) for name, rows in sources.items()]
        every = counts[0].unionByName(counts[1], allowMissingColumns=True).join(marked, "user_id", "left")
        by_shopper = every.groupBy("store_id", "user_id", "erased").agg(*[F.sum(n).alias(n) for n in sources])

        def total(name: str, condition=F.lit(True)):
            return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))

        erased = F.col("erased").isNotNull()
        return by_shopper.groupBy("store_id").agg(
            total("pings").alias("pings"), total("pings", erased).alias("pings_erased"),
            total("checkouts").alias("checkouts"), total("checkouts", erased).alias("checkouts_erased"),
            F.count_if(erased).alias("shoppers_erased"))

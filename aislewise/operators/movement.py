"""How shoppers move through a store: from rack to rack, from rack to till, and
how many are inside at one time.

Pings that follow each other within half an hour belong to one visit.  Ordered
windows run over one shopper's day in one store, never over a whole history, so
a device that never stops pinging is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aislewise.operators.enrich import small_side
from aislewise.operators.shoppers import VISIT_GAP_SECONDS, visit_sessions


def rack_moves(pings: DataFrame, racks: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Moves between two racks that a shopper pinged one after the other, less
    than ``gap_seconds`` apart, and the shoppers who made them.

    Only known racks count.  Pings of one time are taken in the order of their
    rack ids.  Each day is read with the end of the day before, in which the
    ping before the day's first may lie."""
    known = small_side(racks.select("rack_id").distinct())
    places = (pings.where(F.col("user_id").isNotNull() & F.col("store_id").isNotNull())
              .join(known, "rack_id").select("store_id", "user_id", "ts", "rack_id").distinct())
    day = F.to_date("ts")
    late = F.unix_micros("ts") > (F.unix_date(day) + 1) * 86_400_000_000 - gap_seconds * 1_000_000
    visit = Window.partitionBy("store_id", "user_id", "date").orderBy("ts", "rack_id")
    apart = F.unix_micros("ts") - F.unix_micros("_before")
    steps = (places.withColumn("date", F.explode(F.when(late, F.array(day, F.date_add(day, 1))).otherwise(F.array(day))))
             .withColumns({"_before": F.lag("ts").over(visit), "from_rack": F.lag("rack_id").over(visit)})
             .where((day == F.col("date")) & (F.col("from_rack") != F.col("rack_id")) & (apart < gap_seconds * 1_000_000)))
    return (steps.groupBy("store_id", "from_rack", F.col("rack_id").alias("to_rack"), "user_id")
            .agg(F.count("*").alias("moves"))
            .groupBy("store_id", "from_rack", "to_rack")
            .agg(F.sum("moves").alias("moves"), F.count("*").alias("shoppers")))


def rack_to_till_time(line_cats: DataFrame, pings: DataFrame, dim: DataFrame) -> DataFrame:
    """Order lines per store and category, how many of them follow a ping of the
    shopper at the category's rack on the same day, and the mean seconds from the
    latest such ping to the order.

    Pings and lines are put in one table and ordered by time within shopper,
    rack and day; each line then looks back to the last ping."""
    homes = small_side(dim.select(F.col("category_id").cast("string").alias("category_id"), "rack_id")
                       .dropDuplicates(["category_id"]))
    lines = line_cats.join(homes, "category_id").select("store_id", "user_id", "rack_id", "ts",
                                                        "category_id", "category_name")
    known = F.col("user_id").isNotNull()
    seen = (pings.where(known & F.col("rack_id").isNotNull())
            .join(small_side(dim.select("rack_id").distinct()), "rack_id", "left_semi")
            .select("store_id", "user_id", "rack_id", "ts").distinct().withColumn("pinged", F.col("ts")))
    back = (Window.partitionBy("user_id", "store_id", "rack_id", F.to_date("ts"))
            .orderBy("ts", F.col("pinged").isNull()).rowsBetween(Window.unboundedPreceding, 0))
    traced = (lines.where(known).unionByName(seen, allowMissingColumns=True)
              .withColumn("pinged", F.last("pinged", ignorenulls=True).over(back))
              .where(F.col("category_id").isNotNull()))
    every = traced.unionByName(lines.where(~known), allowMissingColumns=True)
    lead = (F.unix_micros("ts") - F.unix_micros("pinged")) / 1e6
    return (every.groupBy("store_id", "category_id", "category_name")
            .agg(F.count("*").alias("lines"), F.count("pinged").alias("traced_lines"), F.avg(lead).alias("avg_lead_s")))


def peak_occupancy(pings: DataFrame) -> DataFrame:
    """The largest number of shoppers in a store at one instant of each day, and
    the first such instant.

    A shopper is present from the first ping of a visit to the last, both
    included; a visit over midnight counts on both days.  Arrivals and departures
    are added up hour by hour, then the hours of a day, so that a busy store's
    day is spread over tasks."""
    visits = visit_sessions(pings.where(F.col("store_id").isNotNull())).select("store_id", "visit_start", "visit_end")
    first, last = F.to_date("visit_start"), F.to_date("visit_end")
    days = visits.withColumn("date", F.explode(F.sequence(first, last)))
    arrival = F.greatest("visit_start", F.col("date").cast("timestamp"))
    departure = F.when(last == F.col("date"), F.col("visit_end"))
    changes = (days.select("store_id", "date", F.explode(F.array(
        F.struct(arrival.alias("ts"), F.lit(1).alias("come"), F.lit(0).alias("go")),
        F.struct(departure.alias("ts"), F.lit(0).alias("come"), F.lit(1).alias("go")))).alias("c"))
        .select("store_id", "date", "c.*").where(F.col("ts").isNotNull())
        .groupBy("store_id", "date", "ts").agg(F.sum("come").alias("come"), F.sum("go").alias("go"))
        .withColumn("hour", F.hour("ts")))
    hour = Window.partitionBy("store_id", "date", "hour").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    # Whoever leaves at an instant is still there at it.
    inside = F.sum(F.col("come") - F.col("go")).over(hour) + F.col("go")
    hours = (changes.withColumn("inside", inside).groupBy("store_id", "date", "hour")
             .agg(F.max(F.struct("inside", (-F.unix_micros("ts")).alias("early"))).alias("top"),
                  F.sum(F.col("come") - F.col("go")).alias("stay")))
    before = Window.partitionBy("store_id", "date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.max(F.struct((F.col("top.inside") + F.coalesce("already", F.lit(0))).alias("inside"),
                          F.col("top.early").alias("early")))
    return (hours.withColumn("already", F.sum("stay").over(before)).groupBy("store_id", "date")
            .agg(peak.alias("peak"))
            .select("store_id", "date", F.col("peak.inside").alias("peak"),
                    F.timestamp_micros(-F.col("peak.early")).alias("peak_ts")))

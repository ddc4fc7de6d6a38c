"""Shopper tables: visit facts, new and repeat visitors, counts and dwell.

A visitor is ``new`` in a period when they pinged exactly once there and
``repeat`` otherwise; it is not a first-ever visit.  User ids are compared
as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aislewise.operators.enrich import small_side
from aislewise.functions import calendar as cal

STORE = ["org_id", "store_id"]


def visit_facts(pings: DataFrame) -> DataFrame:
    """One visit fact per ping with calendar fields and ``visit_count = 1``."""
    return pings.select(*STORE, cal.year("ts").alias("year"), cal.month("ts").alias("month"),
                        cal.day("ts").alias("day"), "ts", "user_id",
                        F.lit(1).alias("visit_count"))


def _label(df: DataFrame) -> DataFrame:
    return df.withColumn("visitor_type",
                         F.when(F.col("visit_count") == 1, "new").otherwise("repeat"))


def visitors(pings: DataFrame, grain: str, legacy: bool = False,
             weight: str | None = None) -> DataFrame:
    """Visitors per store and period, labelled new or repeat.

    ``grain`` is ``day``, ``month``, ``year`` or ``time`` (exact timestamp).
    ``legacy=True`` with ``year`` reproduces older yearly tables, which
    still counted per month (so they equal the monthly counts) but stored no
    month column.  ``weight`` names a column that says how many pings a row
    stands for.
    """
    if grain == "year" and legacy:
        return visitors(pings, "month", weight=weight).drop("month")
    count = (F.sum(weight) if weight else F.count(F.lit(1))).alias("visit_count")
    identified = pings.where(F.col("user_id").isNotNull())
    if grain == "time":
        return _label(identified.groupBy(*STORE, "ts", "user_id")
                      .agg(count))
    date = F.to_date("ts")
    period = {"day": date, "month": F.trunc(date, "month"), "year": F.trunc(date, "year")}[grain]
    counted = (identified.groupBy(*STORE, period.alias("_p"), "user_id")
               .agg(count))
    p = F.col("_p")
    fields = {"day": [F.year(p).alias("year"), F.month(p).alias("month"),
                      F.dayofmonth(p).alias("day")],
              "month": [F.year(p).alias("year"), F.month(p).alias("month")],
              "year": [F.year(p).alias("year")]}[grain]
    return _label(counted.select(*STORE, *fields, "user_id", "visit_count"))


def user_ping_counts(pings: DataFrame) -> DataFrame:
    """Per user and organisation: pings with a rack (can be 0)."""
    return (pings.where(F.col("user_id").isNotNull()).groupBy("user_id", "org_id")
            .agg(F.count("rack_id").alias("n")))


def user_checkout_counts(checkouts: DataFrame) -> DataFrame:
    """Per user and organisation: checkouts with a store."""
    return (checkouts.where(F.col("user_id").isNotNull()).groupBy("user_id", "org_id")
            .agg(F.count("store_id").alias("n")))


def user_footfall(pings: DataFrame) -> DataFrame:
    """Pings per user over all stores and history."""
    return (pings.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("footfall")))


def user_dwell(pings: DataFrame, by_rack: bool = False) -> DataFrame:
    """First and last ping per user (and rack) and the span in milliseconds,
    with no splitting into sessions."""
    keys = ["user_id", "rack_id"] if by_rack else ["user_id"]
    rows = pings.where(F.col("user_id").isNotNull())
    if by_rack:
        rows = rows.where(F.col("rack_id").isNotNull())
    return (rows.groupBy(*keys).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .withColumn("dwell_ms", cal.delta_ms("last_ts", "first_ts")))


# Silence between two pings of a shopper in a store that starts a new visit.
VISIT_GAP_SECONDS = 30 * 60


def visit_sessions(pings: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Split each shopper's pings in a store into visits: a ping starts a
    new visit when it follows the previous one by ``gap_seconds`` or more.

    Pings are first reduced to one row per store, user and gap-wide time
    bucket (first ping, last ping, count), a partial aggregation.  Two pings
    in one bucket are always less than a gap apart, so visits break only
    between buckets: at a bucket whose previous non-empty bucket is not the
    adjacent one, or whose first ping follows the previous bucket's last
    ping by a gap or more.  The ordered window therefore runs over at most
    one row per active bucket of a shopper, however many pings a busy
    device sends.
    """
    width = gap_seconds * 1_000_000
    buckets = (pings.where(F.col("user_id").isNotNull())
               .groupBy("store_id", "user_id",
                        F.floor(F.unix_micros("ts") / width).alias("_bucket"))
               .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"),
                    F.count(F.lit(1)).alias("_pings")))
    w = Window.partitionBy("store_id", "user_id").orderBy("_bucket")
    prev_bucket = F.lag("_bucket").over(w)
    prev_last = F.lag("_last").over(w)
    starts = ((prev_bucket.isNull()) | (prev_bucket != F.col("_bucket") - 1)
              | (F.unix_micros("_first") - F.unix_micros(prev_last) >= width))
    numbered = buckets.withColumn("_new", starts.cast("int")).withColumn(
        "visit_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("store_id", "user_id", "visit_no")
            .agg(F.min("_first").alias("visit_start"), F.max("_last").alias("visit_end"),
                 F.sum("_pings").alias("pings"))
            .select("store_id", "user_id", F.col("visit_no").cast("int").alias("visit_no"),
                    "visit_start", "visit_end", F.col("pings").cast("long").alias("pings"),
                    (F.unix_seconds("visit_end") - F.unix_seconds("visit_start")).alias("dwell_s")))


# The span of each shopper's checkouts, asked of a cached view in SQL.
USER_SPAN_SQL = """
SELECT user_id,
       min(ts) AS first_ts,
       max(ts) AS last_ts,
       datediff(to_date(max(ts)), to_date(min(ts))) AS days,
       unix_seconds(max(ts)) - unix_seconds(min(ts)) AS seconds
FROM {view}
WHERE user_id IS NOT NULL
GROUP BY user_id
"""


STAY_SECONDS = 30 * 60


def category_dwell(pings: DataFrame, dim: DataFrame) -> DataFrame:
    """Time that shoppers spend at each category, per store and day.

    Two consecutive ping times of a shopper in a store, less than half an hour
    apart, are a stay at every category name pinged at both; it counts in full
    for each, on the day it begins.  A shopper's pings are compared day by day,
    each day with the first half hour of the next, so that a device that never
    stops pinging is spread over tasks.
    """
    names = small_side(dim.select("rack_id", "category_name").distinct())
    times = (pings.where(F.col("user_id").isNotNull() & F.col("store_id").isNotNull())
             .select("store_id", "user_id", "ts", "rack_id").distinct().join(names, "rack_id", "left")
             .groupBy("store_id", "user_id", "ts")
             .agg(F.collect_set("category_name").alias("names")))
    day = F.to_date("ts")
    early = F.unix_seconds("ts") % 86400 < STAY_SECONDS
    days = F.when(early, F.array(day, F.date_sub(day, 1))).otherwise(F.array(day))
    visit = Window.partitionBy("store_id", "user_id", "date").orderBy("ts")
    length = F.unix_micros("next_ts") / 1e6 - F.unix_micros("ts") / 1e6
    stays = (times.withColumn("date", F.explode(days))
             .withColumn("next_ts", F.lead("ts").over(visit))
             .withColumn("next_names", F.lead("names").over(visit))
             .where((day == F.col("date")) & (length < STAY_SECONDS))
             .select("store_id", "date", "user_id", length.alias("dwell_s"),
                     F.explode(F.array_intersect("names", "next_names")).alias("category_name")))
    return (stays.groupBy("store_id", "date", "category_name", "user_id")
            .agg(F.sum("dwell_s").alias("dwell_s"))
            .groupBy("store_id", "date", "category_name")
            .agg(F.sum("dwell_s").alias("dwell_s"), F.count("*").alias("shoppers")))


def visitor_retention(pings: DataFrame) -> DataFrame:
    """How many shoppers first seen in a store in one month come back in later
    ones: a row per store, first month and number of months after it.

    A shopper's pings become a set of months before the shuffle, so the number of
    pings does not matter."""
    months = (pings.where(F.col("user_id").isNotNull()).groupBy("store_id", "user_id")
              .agg(F.collect_set(F.trunc("ts", "month")).alias("months"))
              .select("store_id", F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")))
    later = (F.year("month") * 12 + F.month("month") - F.year("cohort_month") * 12 - F.month("cohort_month")).cast("int")
    counts = months.groupBy("store_id", "cohort_month", later.alias("months_later")).agg(F.count("*").alias("shoppers"))
    cohort = Window.partitionBy("store_id", "cohort_month")
    return counts.withColumn("retained_pct", 100.0 * F.col("shoppers") / F.max("shoppers").over(cohort))

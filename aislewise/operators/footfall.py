"""Footfall, sale-count and revenue tables of stores, racks, categories and
products.

Footfall counts pings, not people; sale counts count order lines, not units;
revenue is the exact gross sum of price times quantity (discounts and invoice
totals ignored).  Daily tables group by the UTC date first and derive year,
month and day afterwards, so the hash aggregation keys stay narrow.  Every
aggregation is partial (map-side) before its shuffle, so a store holding a
large share of all rows costs one pre-aggregated row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions import calendar as cal

STORE = ["org_id", "store_id"]


def _ymd(date_col: str = "date") -> list[Column]:
    d = F.col(date_col)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


def revenue_sum(price: str = "unit_price", qty: str = "quantity") -> Column:
    """Exact sum of price times quantity; null prices add nothing."""
    return F.sum(F.col(price) * F.col(qty)).cast("decimal(38,2)")


def category_footfall_daily(ping_cats: DataFrame) -> DataFrame:
    """Pings per store, UTC calendar day and category name."""
    return (ping_cats.groupBy(*STORE, F.to_date("ts").alias("date"), "category_name")
            .agg(F.count(F.lit(1)).alias("footfall"))
            .select(*STORE, *_ymd(), "category_name", "footfall"))


def category_footfall_by_time(ping_cats: DataFrame) -> DataFrame:
    """Pings per store, exact timestamp and category."""
    return (ping_cats.groupBy(*STORE, "ts", "category_id", "category_name")
            .agg(F.count(F.lit(1)).alias("footfall")))


def category_sale_count_daily(line_cats: DataFrame) -> DataFrame:
    """Order lines per store, UTC calendar day and category name."""
    return (line_cats.groupBy(*STORE, F.to_date("ts").alias("date"), "category_name")
            .agg(F.count(F.lit(1)).alias("sale_count"))
            .select(*STORE, *_ymd(), "category_name", "sale_count"))


def category_sale_count_by_time(line_cats: DataFrame) -> DataFrame:
    """Order lines per store, exact order time and category."""
    return (line_cats.groupBy(*STORE, "ts", "category_id", "category_name")
            .agg(F.count(F.lit(1)).alias("sale_count")))


def category_revenue_daily(line_cats: DataFrame) -> DataFrame:
    """Gross revenue per store, UTC calendar day and category name."""
    return (line_cats.groupBy(*STORE, F.to_date("ts").alias("date"), "category_name")
            .agg(revenue_sum().alias("revenue"))
            .select(*STORE, *_ymd(), "category_name", "revenue"))


def category_revenue_by_time(line_cats: DataFrame) -> DataFrame:
    """Gross revenue per store, exact order time and category."""
    return (line_cats.groupBy(*STORE, "ts", "category_id", "category_name")
            .agg(revenue_sum().alias("revenue")))


# Grains of the period tables: the period columns each one fills.
PERIOD_GRAINS = {
    "day": ("year", "month", "day"),
    "week": ("year", "month", "week"),
    "month": ("year", "month"),
    "quarter": ("year", "quarter"),
}
PERIOD_COLUMNS = ["year", "month", "day", "week", "quarter"]


def counts_by_period(rows: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Row counts per key and period for the day, week-of-month, month and
    quarter grains.

    Rows are first counted per key and UTC date (one partial aggregation and
    one shuffle over the facts); the four grains are then rolled up from that
    daily table with grouping sets, so the facts are scanned once.
    """
    daily = (rows.groupBy(*keys, F.to_date("ts").alias("date"))
             .agg(F.count(F.lit(1)).alias("_n")))
    d = F.col("date")
    cal_cols = daily.select(*keys, "_n", F.year(d).alias("year"), F.month(d).alias("month"),
                            F.dayofmonth(d).alias("day"),
                            cal.week_of_month(d.cast("timestamp")).alias("week"),
                            F.quarter(d).alias("quarter"))
    sets = [[*keys, *PERIOD_GRAINS[g]] for g in PERIOD_GRAINS]
    grouped = cal_cols.groupingSets(sets, *keys, *PERIOD_COLUMNS).agg(
        F.sum("_n").alias(measure), F.grouping_id().alias("_gid"))
    # grouping_id bits follow the grouping columns, last column lowest; the keys
    # are in every set, so only the period columns can set a bit (left out).
    gid_of = {}
    for g, cols in PERIOD_GRAINS.items():
        bits = 0
        for i, c in enumerate(PERIOD_COLUMNS):
            if c not in cols:
                bits |= 1 << (len(PERIOD_COLUMNS) - 1 - i)
        gid_of[g] = bits
    grain = F.lit(None).cast("string")
    for g, bits in gid_of.items():
        grain = F.when(F.col("_gid") == bits, F.lit(g)).otherwise(grain)
    return grouped.select(*keys, grain.alias("grain"),
                          *[F.col(c).cast("int").alias(c) for c in PERIOD_COLUMNS],
                          F.col(measure).cast("long").alias(measure))


def store_footfall_by_period(pings: DataFrame) -> DataFrame:
    """Pings per store for the four period grains."""
    return counts_by_period(pings, STORE, "footfall")


def rack_footfall_by_period(pings: DataFrame) -> DataFrame:
    """Pings per store and non-null rack for the four period grains."""
    return counts_by_period(pings.where(F.col("rack_id").isNotNull()),
                            [*STORE, "rack_id"], "footfall")


def store_checkouts_by_period(checkouts: DataFrame) -> DataFrame:
    """Checkouts per store for the four period grains."""
    return counts_by_period(checkouts, STORE, "checkouts")


def rack_footfall_daily(pings: DataFrame) -> DataFrame:
    """Pings per UTC date and non-null rack across all stores."""
    return (pings.where(F.col("rack_id").isNotNull())
            .groupBy(F.to_date("ts").alias("date"), "rack_id")
            .agg(F.count(F.lit(1)).alias("footfall")))


def product_count_daily(lines: DataFrame) -> DataFrame:
    """Lines with a quantity per UTC order date and product (lines, not units)."""
    return (lines.where(F.col("product_id").isNotNull())
            .groupBy(F.to_date("ts").alias("date"), "product_id")
            .agg(F.count("quantity").alias("n")))


def on_day(df: DataFrame, as_of, legacy: bool = False) -> DataFrame:
    """Rows whose UTC date of ``ts`` is ``as_of`` (a date or ISO text).

    Written as a range on ``ts`` so that it reaches the Parquet scan as a
    pushed-down filter.  ``legacy=True`` compares the day of month only, as
    older daily tables did, so the same day of every month matches.
    """
    if legacy:
        day = F.dayofmonth(F.to_date(F.lit(str(as_of))))
        return df.where(F.dayofmonth("ts") == day)
    start = F.to_timestamp(F.lit(str(as_of)))
    return df.where((F.col("ts") >= start) & (F.col("ts") < start + F.expr("INTERVAL 1 DAY")))


def store_footfall_on_day(pings: DataFrame, as_of) -> DataFrame:
    """Identified pings per store on one date (a store can show 0)."""
    return (on_day(pings, as_of).groupBy(*STORE).agg(F.count("user_id").alias("footfall"))
            .select(F.to_date(F.lit(str(as_of))).alias("date"), *STORE, "footfall"))


def user_activity_on_day(pings: DataFrame, as_of) -> DataFrame:
    """Pings per user and store on one date."""
    return (on_day(pings, as_of).where(F.col("user_id").isNotNull())
            .groupBy("user_id", *STORE).agg(F.count(F.lit(1)).alias("n")))


def user_checkouts_on_day(checkouts: DataFrame, as_of) -> DataFrame:
    """Checkouts per user and store on one date."""
    return (on_day(checkouts, as_of).where(F.col("user_id").isNotNull())
            .groupBy("user_id", *STORE).agg(F.count(F.lit(1)).alias("n"))
            .select(F.to_date(F.lit(str(as_of))).alias("date"), "user_id", *STORE, "n"))


def category_sales_on_day(lines: DataFrame, as_of) -> DataFrame:
    """One date's order lines with a user, per store and item category text."""
    return (on_day(lines, as_of).groupBy(*STORE, "category_id")
            .agg(F.count("user_id").alias("n")))


def order_revenue(items: str = "items") -> Column:
    """Exact gross amount of one checkout's item list (0 for none).

    Prices and quantities are taken as ``items.unit_price`` and
    ``items.quantity`` arrays, so the scan reads only those two item fields.
    """
    zero = F.lit(0).cast("decimal(38,2)")
    amounts = F.zip_with(F.col(f"{items}.unit_price"), F.col(f"{items}.quantity"),
                         lambda p, q: F.coalesce(p * q, F.lit(0)))
    total = F.aggregate(amounts, zero, lambda acc, a: (acc + a).cast("decimal(38,2)"))
    return F.coalesce(total, zero)


def store_daily_kpis(pings: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Per store and UTC date: footfall, distinct visitors, checkouts and
    gross revenue.

    Pings and checkouts become rows of one union with measure columns
    (checkout rows carry no user, so they never count as visitors) and are
    aggregated once; the distinct count is planned as a partial aggregation
    per store, day and user, so the logs are shuffled once and no join is
    needed.  A day seen on one side only gets zeros for the other.
    """
    zero = F.lit(0).cast("decimal(38,2)")
    ping_rows = pings.select("store_id", F.to_date("ts").alias("date"), "user_id",
                             F.lit(1).alias("_ping"), F.lit(0).alias("_checkout"),
                             F.lit(None).cast("decimal(38,2)").alias("_amount"))
    checkout_rows = checkouts.select("store_id", F.to_date("ts").alias("date"),
                                     F.lit(None).cast("string").alias("user_id"),
                                     F.lit(0).alias("_ping"), F.lit(1).alias("_checkout"),
                                     order_revenue().alias("_amount"))
    return (ping_rows.unionByName(checkout_rows).groupBy("store_id", "date")
            .agg(F.sum("_ping").cast("long").alias("footfall"),
                 F.count_distinct("user_id").alias("visitors"),
                 F.sum("_checkout").cast("long").alias("checkouts"),
                 F.coalesce(F.sum("_amount"), zero).cast("decimal(38,2)").alias("revenue")))

# Delay between an event and its storage beyond which it counts as late.
LATE_AFTER_SECONDS = 3600


def late_arrivals(pings: DataFrame, checkouts: DataFrame,
                  late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per store and UTC event date: pings and checkouts, how many of each
    were stored more than ``late_after_seconds`` after their event time, and
    the longest delay in seconds.  Late rows are the ones that make stored
    daily summaries change after the day, so this shows how far back a
    refresh has to reach.  Both logs go through one union and one
    aggregation."""
    def rows(df: DataFrame, is_ping: bool) -> DataFrame:
        return df.select("store_id", F.to_date("ts").alias("date"),
                         (F.unix_seconds("recorded_at") - F.unix_seconds("ts")).alias("_delay"),
                         F.lit(is_ping).alias("_is_ping"))
    late = F.col("_delay") > late_after_seconds
    ping = F.col("_is_ping")
    return (rows(pings, True).unionByName(rows(checkouts, False))
            .groupBy("store_id", "date")
            .agg(F.count_if(ping).alias("pings"), F.count_if(ping & late).alias("late_pings"),
                 F.count_if(~ping).alias("checkouts"),
                 F.count_if(~ping & late).alias("late_checkouts"),
                 F.max("_delay").alias("max_delay_s")))

"""Dashboard reports: category trends, footfall funnel, sales-footfall
timeline, category conversion and their JSON payloads.

Reports are computed for every store and every period of the ``day``,
``month`` and ``year`` grains at once; a dashboard request is then a filter.
A period is carried as its first day (``_start``) while computing, so joins
between report parts use plain non-null keys; ``year, month, day`` (month
null for years, day null unless days) are derived at the end.  Stores are
keyed by ``store_id`` alone.

Additive measures (counts, sums) are aggregated once per day and rolled up
to months and years from the daily table.  Distinct-shopper measures are not
additive, so shoppers are first reduced to one row per store, day and user
and then expanded to the three grains before counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aislewise.functions.calendar import period_columns
from aislewise.operators.enrich import small_side

TOP_K = 3


def _grain_starts(date: Column) -> Column:
    """Array of (grain, first day of period) for the three grains."""
    return F.array(
        F.struct(F.lit("day").alias("grain"), date.alias("_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc(date, "month").alias("_start")),
        F.struct(F.lit("year").alias("grain"), F.trunc(date, "year").alias("_start")),
    )


def expand_grains(df: DataFrame, date_col: str = "_date") -> DataFrame:
    """Each row once per grain, with ``grain`` and the period start ``_start``."""
    return (df.withColumn("_g", F.explode(_grain_starts(F.col(date_col))))
            .withColumn("grain", F.col("_g.grain"))
            .withColumn("_start", F.col("_g._start"))
            .drop("_g", date_col))


def _with_period(df: DataFrame) -> DataFrame:
    return df.select("*", *period_columns("_start", "grain")).drop("_start")


def _share(value: str, part_keys: list[str]) -> Column:
    """100 times value over its sum across the partition; null when the sum is 0."""
    total = F.sum(value).over(Window.partitionBy(*part_keys))
    return F.try_divide(F.col(value).cast("double") * 100, total.cast("double"))


PERIOD_KEYS = ["store_id", "grain", "_start"]


def daily_pings(pings: DataFrame) -> DataFrame:
    """``pings`` counted per store, day, shopper and rack, with the day's start
    as ``ts``.  Every report takes these rows in place of single pings."""
    return (pings.groupBy("org_id", "store_id", F.date_trunc("day", "ts").alias("ts"), "user_id",
                          "rack_id").agg(F.count(F.lit(1)).alias("pings")))


def daily_sales(checkouts: DataFrame) -> DataFrame:
    """``amount`` sold per store, day, shopper and category, with the day's start
    as ``ts``.  Checkouts without lines count under a null category.  Every
    report takes these rows in place of order lines or checkouts."""
    lines = F.arrays_zip("items.category_id", "items.unit_price", "items.quantity")
    return (checkouts.select("store_id", "ts", "user_id", F.explode_outer(lines).alias("_i"))
            .groupBy("store_id", F.date_trunc("day", "ts").alias("ts"), "user_id",
                     F.col("_i.category_id").alias("category_id"))
            .agg(F.sum(F.col("_i.unit_price") * F.col("_i.quantity")).alias("amount")))


def _amount(lines: DataFrame) -> Column:
    return F.col("amount") if "amount" in lines.columns else F.col("unit_price") * F.col("quantity")


def _pings(pings: DataFrame) -> Column:
    return F.col("pings") if "pings" in pings.columns else F.lit(1)


def category_sales_by_period(line_cats: DataFrame) -> DataFrame:
    """Exact revenue per store, period and category name (null when every
    price was null)."""
    daily = (line_cats.groupBy("store_id", F.to_date("ts").alias("_date"), "category_name")
             .agg(F.sum(_amount(line_cats)).alias("_daily_sale")))
    return (expand_grains(daily).groupBy(*PERIOD_KEYS, "category_name")
            .agg(F.sum("_daily_sale").cast("decimal(38,2)").alias("sale")))


def category_footfall_by_period(ping_cats: DataFrame) -> DataFrame:
    """Ping-category rows per store, period and category name."""
    daily = (ping_cats.groupBy("store_id", F.to_date("ts").alias("_date"), "category_name")
             .agg(F.sum(_pings(ping_cats)).alias("_n")))
    return (expand_grains(daily).groupBy(*PERIOD_KEYS, "category_name")
            .agg(F.sum("_n").cast("long").alias("footfall")))


def _top(df: DataFrame, measure: str) -> DataFrame:
    w = Window.partitionBy(*PERIOD_KEYS).orderBy(F.col(measure).desc(), F.col("category_name").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= TOP_K)


def trend_top_sales(line_cats: DataFrame) -> DataFrame:
    """Top three categories by revenue per store and period, with each one's
    share of the store-period revenue taken before the cut."""
    sales = category_sales_by_period(line_cats).where(F.col("sale").isNotNull())
    shared = sales.withColumn("sale_pct", _share("sale", PERIOD_KEYS))
    return _with_period(_top(shared, "sale")).select(
        "store_id", "grain", "year", "month", "day", "category_name", "sale", "sale_pct", "rank")


def trend_top_footfall(ping_cats: DataFrame) -> DataFrame:
    """Top three categories by footfall per store and period."""
    return _with_period(_top(category_footfall_by_period(ping_cats), "footfall")).select(
        "store_id", "grain", "year", "month", "day", "category_name", "footfall", "rank")


def _shopper_periods(days: DataFrame, keys: list[str], measures: list[Column]) -> DataFrame:
    """Rows of one shopper and day as one row per ``keys``, shopper, grain and period.

    All periods of a shopper are built where the shopper's days are, so the
    days are moved once, not once per grain.  They are dealt over every shuffle
    partition: left to itself, adaptive execution merges small partitions, and
    the threefold rows of a merged one fill gigabytes in a single task.
    """
    partitions = int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = days.repartition(partitions, *keys, "user_id")
    return expand_grains(dealt).groupBy(*keys, "grain", "_start", "user_id").agg(*measures)


def footfall_funnel(pings: DataFrame, checkouts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per store and period: shoppers seen (``total``), those who reached a
    category rack (``interested``), those of them who checked out in the
    same store and period (``converted``) and the rest (``failed``).

    Pings and checkouts meet in one union, which is reduced to a row per store
    and shopper (null for anonymous rows, so that a period seen only through
    them still gets a row of zeros), first for each day and then for each
    period.  Each log is scanned once.
    """
    category_racks = small_side(dim.select("rack_id").distinct()
                                 .withColumn("_at_category", F.lit(True)))
    day_keys = ["store_id", F.to_date("ts").alias("_date"), "user_id"]
    rows = (pings.select("store_id", "ts", "user_id", "rack_id").join(category_racks, "rack_id", "left")
            .select(*day_keys, F.lit(True).alias("_seen"), "_at_category")
            .unionByName(checkouts.select(*day_keys, F.lit(True).alias("_bought")),
                         allowMissingColumns=True))
    flags = [F.max(c).alias(c) for c in ("_seen", "_at_category", "_bought")]
    daily = rows.groupBy("store_id", "_date", "user_id").agg(*flags)
    known = F.col("user_id").isNotNull()
    counts = (_shopper_periods(daily, ["store_id"], flags).groupBy(*PERIOD_KEYS)
              .agg(F.max("_seen").alias("_seen"),
                   F.count_if(known & F.col("_seen")).alias("total"),
                   F.count_if(known & F.col("_at_category")).alias("interested"),
                   F.count_if(known & F.col("_at_category") & F.col("_bought")).alias("converted"))
              .where("_seen").drop("_seen"))
    return _with_period(counts.withColumn("failed", F.col("interested") - F.col("converted"))).select(
        "store_id", "grain", "year", "month", "day", "total", "interested", "converted", "failed")


def sales_footfall_timeline(pings: DataFrame, line_cats: DataFrame) -> DataFrame:
    """Daily series per store of revenue and of new and returning shoppers,
    each with the day's share of its calendar month.  The pings are counted
    once per store, day and user (null users included, for the days seen
    only through anonymous pings); those rows and the order lines meet in
    one union and one aggregation per store and day, with no join."""
    per_user = (pings.groupBy("store_id", F.to_date("ts").alias("date"), "user_id")
                .agg(F.sum(_pings(pings)).alias("_pings"))
                .select("store_id", "date", "user_id", "_pings",
                        F.lit(None).cast("decimal(38,2)").alias("_amount")))
    sale_rows = line_cats.select("store_id", F.to_date("ts").alias("date"),
                                 F.lit(None).cast("string").alias("user_id"),
                                 F.lit(None).cast("long").alias("_pings"),
                                 _amount(line_cats).cast("decimal(38,2)").alias("_amount"))
    known = F.col("user_id").isNotNull()
    filled = (per_user.unionByName(sale_rows).groupBy("store_id", "date")
              .agg(F.coalesce(F.sum("_amount"), F.lit(0).cast("decimal(38,2)"))
                   .cast("decimal(38,2)").alias("sale"),
                   F.count_if(known & (F.col("_pings") == 1)).alias("new_visitors"),
                   F.count_if(known & (F.col("_pings") > 1)).alias("old_visitors")))
    month = ["store_id", F.trunc("date", "month")]
    w = Window.partitionBy(*month)

    def pct(c: str) -> Column:
        return F.try_divide(F.col(c).cast("double") * 100, F.sum(c).over(w).cast("double"))

    return filled.select(
        "store_id", "date", "sale", pct("sale").alias("sale_pct"),
        (F.col("new_visitors") + F.col("old_visitors")).alias("total_visitors"),
        "new_visitors", pct("new_visitors").alias("new_pct"),
        "old_visitors", pct("old_visitors").alias("old_pct"))


def category_conversion(ping_cats: DataFrame, line_cats: DataFrame) -> DataFrame:
    """Per store, period and category name: revenue, shoppers who pinged the
    category, and how many of them bought a line of it in the same store and
    period, with percentages.

    Pings and lines meet in one union, which is reduced to a row per store,
    category and shopper (null for anonymous rows), first for each day and
    then for each period; counting those rows gives all measures.  Each log
    is scanned once and nothing is joined.
    """
    keys = [*PERIOD_KEYS, "category_name"]
    day_keys = ["store_id", F.to_date("ts").alias("_date"), "category_name", "user_id"]
    rows = ping_cats.select(*day_keys, F.lit(True).alias("_pinged")).unionByName(
        line_cats.select(*day_keys, F.lit(True).alias("_bought"), _amount(line_cats).alias("_sale")),
        allowMissingColumns=True)
    measures = [F.max("_pinged").alias("_pinged"), F.max("_bought").alias("_bought"),
                F.sum("_sale").alias("_sale")]
    daily = rows.groupBy("store_id", "_date", "category_name", "user_id").agg(*measures)
    shoppers = _shopper_periods(daily, ["store_id", "category_name"], measures)
    known = F.col("user_id").isNotNull()
    filled = shoppers.groupBy(*keys).agg(
        F.coalesce(F.sum("_sale"), F.lit(0)).cast("decimal(38,2)").alias("sale"),
        F.count_if(known & F.col("_pinged")).alias("visitors"),
        F.count_if(known & F.col("_pinged") & F.col("_bought")).alias("converted"))
    out = filled.select(
        "*",
        (F.col("visitors") - F.col("converted")).alias("failed"),
        _share("sale", PERIOD_KEYS).alias("sale_pct"),
        _share("visitors", PERIOD_KEYS).alias("visitors_pct"))
    out = out.select(
        "*",
        F.try_divide(F.col("converted").cast("double") * 100, F.col("visitors").cast("double"))
        .alias("converted_pct"),
        F.try_divide(F.col("failed").cast("double") * 100, F.col("visitors").cast("double"))
        .alias("failed_pct"))
    return _with_period(out).select(
        "store_id", "grain", "year", "month", "day", "category_name", "sale", "sale_pct",
        "visitors", "visitors_pct", "converted", "converted_pct", "failed", "failed_pct")


KEEP_NULLS = {"ignoreNullFields": "false"}


def _payload(df: DataFrame, report: str, keys: list[str], fields: list[str],
             order: list[str]) -> DataFrame:
    """One JSON document per store and period: the rows of the report,
    sorted, as an array of objects.  Each group is small and bounded (top
    three, a store's categories, or the days of a month)."""
    entry = F.struct(*[F.col(c) for c in order], *[F.col(f) for f in fields if f not in order])
    docs = (df.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_rows"))
            .select(*keys, F.lit(report).alias("report"),
                    F.to_json(F.struct(F.col("_rows").alias("rows")), KEEP_NULLS).alias("payload")))
    return docs


def _trends(top_sales: DataFrame, top_footfall: DataFrame, keys: list[str]) -> DataFrame:
    """One JSON document per store and period with the ranked ``sale`` and
    ``footfall`` lists; a list without entries is empty."""
    sale = F.struct("rank", "category_name", "sale", "sale_pct")
    footfall = F.struct("rank", "category_name", "footfall")
    both = top_sales.select(*keys, sale.alias("_sale")).unionByName(
        top_footfall.select(*keys, footfall.alias("_footfall")), allowMissingColumns=True)
    lists = F.struct(*[F.array_sort(F.collect_list(f"_{n}")).alias(n) for n in ("sale", "footfall")])
    return (both.groupBy(*keys).agg(lists.alias("_lists"))
            .select(*keys, F.lit("trends").alias("report"),
                    F.to_json("_lists", KEEP_NULLS).alias("payload")))


def dashboard_payloads(top_sales: DataFrame, top_footfall: DataFrame, funnel: DataFrame,
                       timeline: DataFrame, conversion: DataFrame) -> DataFrame:
    """The dashboard responses as ``store_id, grain, year, month, day,
    report, payload`` rows, one JSON document per store, period and report."""
    period = ["store_id", "grain", "year", "month", "day"]
    tl = timeline.select(
        "store_id", F.lit("month").alias("grain"), F.year("date").alias("year"),
        F.month("date").alias("month"), F.lit(None).cast("int").alias("day"), "date",
        "sale", "sale_pct", "total_visitors", "new_visitors", "new_pct", "old_visitors", "old_pct")
    parts = [
        _trends(top_sales, top_footfall, period),
        _payload(funnel, "footfall_funnel", period,
                 ["total", "interested", "converted", "failed"], []),
        _payload(tl, "sales_footfall_timeline", period,
                 ["sale", "sale_pct", "total_visitors", "new_visitors", "new_pct",
                  "old_visitors", "old_pct"], ["date"]),
        _payload(conversion, "category_conversion", period,
                 ["sale", "sale_pct", "visitors", "visitors_pct", "converted", "converted_pct",
                  "failed", "failed_pct"], ["category_name"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""General table operators: projections, repeats, unions, differences,
orderings and element-wise transforms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aislewise.functions import calendar as cal


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats removed (all columns compared, nulls equal)."""
    return df.distinct()


def union_history(batch: DataFrame, history: DataFrame, tag_col: str | None = None,
                  batch_tag: str = "feed", history_tag: str = "log") -> DataFrame:
    """All rows of both, matched by column name, with no deduplication.

    Columns that one side lacks are dropped so the union is well-typed; a
    ``tag_col`` records where each row came from.
    """
    common = [c for c in batch.columns if c in history.columns]
    b, h = batch.select(*common), history.select(*common)
    if tag_col:
        b = b.withColumn(tag_col, F.lit(batch_tag))
        h = h.withColumn(tag_col, F.lit(history_tag))
    return b.unionByName(h)


def subtract_values(left: DataFrame, right: DataFrame, key: str = "value",
                    batch_col: str | None = None) -> DataFrame:
    """Rows of ``left`` whose value does not occur in ``right`` (within the
    same batch when ``batch_col`` is given).  Unlike a set difference every
    surviving duplicate stays; nulls match each other."""
    keys = [batch_col, key] if batch_col else [key]
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    return left.join(right.select(*keys).distinct(), cond, "left_anti")


def scale_column(df: DataFrame, column: str, factor, out: str | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Element-wise multiplication of one column; nulls stay null."""
    return df.select(*keep, (F.col(column) * F.lit(factor)).alias(out or column))


def earliest(df: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """The single first row by ``order`` (a distributed top-1, no global sort)."""
    return df.orderBy(*order).limit(1).select(*columns)


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows in a defined order, numbered from 1.

    ``orderBy().limit()`` runs as a per-task top-n followed by one merge of
    at most ``n`` rows per task, so the full table is never sorted.
    """
    head = df.orderBy(*order).limit(n)
    # The window spans at most n rows, so one partition is fine here.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def non_buyer_pings(pings: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Pings of shoppers with no checkout in that store on that UTC date.

    Null user ids match each other.  Every surviving ping stays, repeats
    included.  The checkout side is reduced to distinct keys before the anti
    join, so it shuffles at most one row per shopper, store and day.
    """
    buys = (checkouts.select("store_id", F.to_date("ts").alias("_d"), "user_id").distinct())
    p = pings.withColumn("_d", F.to_date("ts"))
    cond = [p["store_id"] == buys["store_id"], p["_d"] == buys["_d"],
            p["user_id"].eqNullSafe(buys["user_id"])]
    return p.join(buys, cond, "left_anti").drop("_d")


def calendar_fields(times: DataFrame, ts: str = "ts") -> DataFrame:
    """Calendar fields of each distinct time."""
    t = F.col(ts)
    return times.select(t).distinct().select(
        t, cal.day(t).alias("day"), cal.month(t).alias("month"), cal.year(t).alias("year"),
        cal.quarter(t).alias("quarter"), cal.week_of_month(t).alias("week_of_month"),
        cal.plus_24h(t).alias("ts_plus_24h"))


def legacy_calendar_fields(times: DataFrame, ts: str = "ts") -> DataFrame:
    """Calendar fields of each distinct time as the legacy tables hold them."""
    t = F.col(ts)
    return times.select(t).distinct().select(
        t, cal.day(t).alias("day"), cal.legacy_month(t).alias("month"),
        cal.legacy_year(t).alias("year"), cal.legacy_quarter(t).alias("quarter"),
        cal.week_of_month(t).alias("week_of_month"))

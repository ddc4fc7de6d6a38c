"""Dimension joins: racks, categories, order-line categories and product lists.

Racks, categories and the product lists are dimension tables of a fixed size
that does not grow with the facts.  They are broadcast only if file sizes
prove them small (``small_side``); beyond the limit the join falls back to a
shuffle join, which adaptive execution may still convert at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.schemas import ORDER_LINE_COLUMNS

# Largest dimension, in bytes of the tables it is read from, that is broadcast
# to every executor.
BROADCAST_BYTES = 64 << 20


def small_side(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when the tables it reads hold at most
    ``limit`` bytes.

    The sizes come from file statistics, so no job runs.  The size that Spark
    estimates for a join of two small tables is their product, which is why
    the tables themselves are measured.
    """
    if df.isStreaming:
        return df
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return F.broadcast(df) if size <= limit else df


def rack_category_dim(racks: DataFrame, categories: DataFrame) -> DataFrame:
    """Every category with the rack and store that hold it.

    Categories naming an unknown rack are left out; a rack holding several
    categories gives several rows; names are kept as stored.
    """
    r = racks.select("rack_id", "store_id")
    c = categories.select("category_id", "category_name", "rack_id")
    return c.join(small_side(r), "rack_id").select("rack_id", "store_id", "category_id",
                                                   "category_name")


def ping_categories(pings: DataFrame, dim: DataFrame) -> DataFrame:
    """Pings joined on exact ``rack_id`` to the dimension: one row per
    category on the pinged rack.  Null or unknown racks give nothing; the
    ping's own org, store, user and time are kept, and ``pings`` where the
    rows are counts of pings."""
    d = small_side(dim.select("rack_id", "category_id", "category_name"))
    return (pings.where(F.col("rack_id").isNotNull())
            .join(d, "rack_id")
            .select("user_id", "org_id", "store_id", "rack_id", "ts", "category_id",
                    "category_name", *[c for c in ("pings",) if c in pings.columns]))


ITEM_FIELDS = tuple(ORDER_LINE_COLUMNS[5:])


def order_lines(checkouts: DataFrame, fields: tuple[str, ...] = ITEM_FIELDS) -> DataFrame:
    """One row per item, carrying the checkout's order, user, store and
    order time.  Empty or null item lists give nothing; repeats stay.

    Only the item ``fields`` asked for are read: they are taken as
    ``items.<field>`` arrays, which Parquet scans prune to those leaf
    columns, and zipped back into one struct per line.
    """
    head = ["order_id", "user_id", "org_id", "store_id", "ts"]
    if tuple(fields) == ITEM_FIELDS:
        exploded = checkouts.select(*head, F.explode("items").alias("_i"))
    else:
        zipped = F.arrays_zip(*[F.col(f"items.{f}").alias(f) for f in fields])
        exploded = checkouts.select(*head, F.explode(zipped).alias("_i"))
    return exploded.select(*head, *[F.col(f"_i.{c}").alias(c) for c in fields])


def line_categories(lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Order lines whose category text equals a dimension category id
    exactly, with its name.  A line matches at most one category."""
    d = small_side(dim.select(F.col("category_id").cast("string").alias("category_id"),
                              "category_name").dropDuplicates(["category_id"]))
    keep = [c for c in ("order_id", "user_id", "org_id", "store_id", "ts", "product_id",
                        "category_id", "quantity", "unit_price", "discount", "amount") if c in lines.columns]
    return (lines.where(F.col("category_id").isNotNull())
            .join(d, "category_id")
            .select(*keep, "category_name"))


def product_semi_join(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose ``product_id`` is listed in ``products``; a product listed
    twice still keeps a line once."""
    listed = small_side(products.select("product_id").where(F.col("product_id").isNotNull())
                        .distinct())
    return lines.join(listed, "product_id", "left_semi")


def indicator_purchases(lines: DataFrame, indicators: DataFrame) -> DataFrame:
    """Order lines of products whose purchase suggests an allergy."""
    return product_semi_join(lines, indicators).select(
        "order_id", "user_id", "org_id", "store_id", "ts", "product_id", "quantity")


def rack_store(pings: DataFrame, racks: DataFrame) -> DataFrame:
    """Pings with the store that owns the pinged rack (stream or batch)."""
    r = small_side(racks.select("rack_id", F.col("store_id").alias("rack_store_id")))
    return pings.join(r, "rack_id")

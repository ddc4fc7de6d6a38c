"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.common import durable


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each node of ``edges``: ``node`` and
    ``root``, for every node but the roots themselves.

    Alternates two rewrites until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Both keep the components and shorten all paths, so the number of rounds
    grows with the logarithm of the longest path.  Edges with a null end or
    equal ends are ignored.
    """
    stars = durable(edges.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = _fingerprint(stars)
    while True:
        stars = durable(_link_smaller(_link_larger(stars)))
        changed = _fingerprint(stars)
        if changed == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = changed


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    rest = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rest.union(least.select("a", F.col("m").alias("b"))).distinct()

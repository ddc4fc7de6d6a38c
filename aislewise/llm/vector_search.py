"""Approximate nearest neighbours by cosine, with an adaptive dimension scan.

Vectors are dealt to lists around centroids.  Within a list, randomly rotated
vectors are compared a block of columns at a time, and a hypothesis test on the
partial distance drops candidates that can no longer be among the nearest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.common import durable

#: Most vectors that centroids are fitted on, chosen by a hash of their ids.
FIT_ROWS = 20_000
MOST_LISTS = 4096
GROUP_ROWS = 8192
COLUMNS = 16
DOUBT = 2.1  # standard errors that a partial distance may lie off
PAIRS = 1 << 21


def unit_rows(rows) -> np.ndarray:
    x = np.array(list(rows), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class VectorLists:
    """Centroids, a random rotation, and how many lists a query has to probe
    for the aimed recall, all taken from a sample of the vectors."""

    def __init__(self, sample: np.ndarray, total: int, neighbours: int, recall: float):
        rng = np.random.default_rng(0)
        size = sample.shape[1]
        self.rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
        self.sample = sample
        lists = int(np.clip(np.sqrt(total), 1, min(MOST_LISTS, max(1, len(sample) // 4))))
        self.centroids = sample[rng.choice(len(sample), lists, replace=False)]
        for _ in range(10):
            own = (sample @ self.centroids.T).argmax(axis=1)
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, own, sample)
            norm = np.linalg.norm(sums, axis=1, keepdims=True)
            self.centroids = np.where(norm > 1e-9, sums / np.maximum(norm, 1e-9), self.centroids)
        self.own = own = (sample @ self.centroids.T).argmax(axis=1)
        asked = rng.choice(len(sample), min(500, len(sample)), replace=False)
        near = sample[asked] @ sample.T
        near[np.arange(len(asked)), asked] = -np.inf
        near = np.argsort(-near, axis=1)[:, :neighbours]
        rank = np.argsort(np.argsort(-(sample[asked] @ self.centroids.T), axis=1), axis=1)
        self.probes = 1 + int(np.quantile(np.take_along_axis(rank, own[near], axis=1), recall))

    def assign(self, vectors: pd.Series) -> pd.Series:
        return pd.Series((unit_rows(vectors) @ self.centroids.T).argmax(axis=1).astype(np.int32))

    def route(self, vectors: pd.Series, neighbours: int, sizes: np.ndarray) -> pd.DataFrame:
        """The lists to probe, more where they are small (``sizes``), and a
        squared distance within which they hold enough neighbours, known from
        the sample's vectors in them."""
        x = unit_rows(vectors)
        lists = np.argsort(-(x @ self.centroids.T), axis=1, kind="stable")
        needed = 1 + (np.cumsum(sizes[lists], axis=1) <= neighbours).sum(axis=1)
        counts = np.minimum(np.maximum(needed, self.probes), lists.shape[1])
        probed = np.zeros((len(x), len(self.centroids)), bool)
        np.put_along_axis(probed, lists, np.arange(lists.shape[1]) < counts[:, None], axis=1)
        reach = np.full(len(x), np.inf)
        if len(self.sample) > neighbours:
            for a in range(0, len(x), 256):
                apart = np.where(probed[a:a + 256][:, self.own], 2 - 2 * (x[a:a + 256] @ self.sample.T), np.inf)
                reach[a:a + 256] = np.partition(apart, neighbours, axis=1)[:, neighbours] + 1e-6
        return pd.DataFrame({"lists": [row[:n] for row, n in zip(lists.astype(np.int32), counts)], "reach": reach})

    def search(self, queries: np.ndarray, reach: np.ndarray, vectors: np.ndarray,
               neighbours: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) that hold each query's nearest ``neighbours``
        of ``vectors`` with a distance below ``reach``."""
        size = vectors.shape[1]
        q, x = (queries @ self.rotation).astype(np.float32), (vectors @ self.rotation).astype(np.float32)
        found = []
        step = max(1, PAIRS // max(1, len(x)))
        for a in range(0, len(q), step):
            some, near = q[a:a + step], reach[a:a + step]
            head = slice(0, COLUMNS)
            partial = ((some[:, head] ** 2).sum(axis=1)[:, None] + (x[:, head] ** 2).sum(axis=1)
                       - 2 * some[:, head] @ x[:, head].T)
            for seen in range(COLUMNS, size + COLUMNS, COLUMNS):
                seen = min(seen, size)
                limit = near * (1 if seen == size else seen / size * (1 + DOUBT / np.sqrt(seen)) ** 2) + 1e-5
                if seen <= COLUMNS:
                    i, j = np.nonzero(partial <= limit[:, None])
                    partial = partial[i, j]
                else:
                    part = slice(seen - (seen % COLUMNS or COLUMNS), seen)
                    partial = partial + ((some[i, part] - x[j, part]) ** 2).sum(axis=1)
                    near_enough = partial <= limit[i]
                    i, j, partial = i[near_enough], j[near_enough], partial[near_enough]
                if seen == size:
                    break
            order = np.lexsort((partial, i))
            i, j, partial = i[order], j[order], partial[order]
            first = np.searchsorted(i, i)
            last = partial[np.minimum(first + neighbours - 1, np.searchsorted(i, i, "right") - 1)]
            best = partial <= last + 1e-5  # rounding must not decide; exact scores do
            found.append((i[best] + a, j[best]))
        return tuple(np.concatenate(f) for f in zip(*found)) if found else (np.empty(0, int),) * 2


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows in double precision."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows that can be compared: not null, of
    the most common length, with finite components that are not all zero.  Of
    rows that repeat an id the smallest vector stays."""
    fine = (vectors.where("vec_id is not null and embedding is not null and size(embedding) > 0")
            .where(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)))
            .where(F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    sizes = fine.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return fine.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def nearest_vectors(vectors: DataFrame, asked, neighbours: int = 5, recall: float = 0.97) -> DataFrame:
    """The nearest other vectors of each row for which ``asked`` (a condition
    on ``vec_id``) holds: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``score`` is the cosine of the original vectors in double precision; ties
    go to the smaller ``vec_id``.  ``recall`` is the share of true neighbours
    aimed at when the number of probed lists is chosen.  Every vector is
    indexed, and every query gets ``neighbours`` rows, or all others if there are
    fewer: those left short by a dropped candidate are searched again without
    dropping any.  Equal vectors are searched once and share the outcome.  Rows that
    ``usable_vectors`` leaves out take no part; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    every = durable(usable_vectors(vectors).withColumn("asked", asked))
    kinds = every.groupBy("embedding").agg(F.min("vec_id").alias("key"), F.max("asked").alias("asked"),
                                           F.count("*").alias("copies"))
    sample = kinds.orderBy(F.xxhash64("key"), "key").limit(FIT_ROWS).select("embedding").toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total = every.count()
    lists = spark.sparkContext.broadcast(VectorLists(unit_rows(sample["embedding"]), total, neighbours, recall))

    @F.pandas_udf("int")
    def assign(rows: pd.Series) -> pd.Series:
        return lists.value.assign(rows)

    dealt = durable(kinds.withColumn("list", assign("embedding")))
    sizes = np.zeros(len(lists.value.centroids), np.int64)
    for row in dealt.groupBy("list").agg(F.sum("copies").alias("n")).collect():
        sizes[row["list"]] = row["n"]

    @F.pandas_udf("lists array<int>, reach double")
    def route(rows: pd.Series) -> pd.DataFrame:
        return lists.value.route(rows, neighbours, sizes)

    routed = durable(dealt.where("asked").select("key", "embedding", route("embedding").alias("to"))
                     .select(F.col("key").alias("query"), F.col("embedding").alias("wanted"), "to.reach",
                             F.explode("to.lists").alias("list")))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias(name))

    def search(found: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if found.empty or queries.empty:
            return pd.DataFrame({"query": [], "key": [], "score": []})
        x, q = np.array(found["embedding"].tolist()), np.array(queries["wanted"].tolist())
        i, j = lists.value.search(unit_rows(q), queries["reach"].to_numpy(), unit_rows(x), neighbours + 1)
        return pd.DataFrame({"query": queries["query"].to_numpy()[i], "key": found["key"].to_numpy()[j],
                             "score": cosine(q[i], x[j])})

    # Only the first few of equal vectors can be among the nearest.
    members = every.join(kinds.select("embedding", "key"), "embedding").select("vec_id", "key", "asked")
    turn = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    first = members.withColumn("turn", turn).where(F.col("turn") <= neighbours + 1).select("vec_id", "key")
    queries = members.where("asked").select(F.col("vec_id").alias("query_id"), F.col("key").alias("query"))

    def answers(routed: DataFrame) -> DataFrame:
        # One row for each of at most MOST_LISTS lists.
        shares = F.broadcast(blocks(dealt, "vector_blocks").join(blocks(routed, "query_blocks"), "list"))

        def share(rows: DataFrame, key: str, own: str, other: str):
            return (rows.join(shares, "list")
                    .withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}s")).cast("int"))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                    .drop(f"{own}s", f"{other}s").groupBy("list", "vector_block", "query_block"))

        pairs = (share(dealt.select("key", "embedding", "list"), "key", "vector_block", "query_block")
                 .cogroup(share(routed, "query", "query_block", "vector_block"))
                 .applyInPandas(search, "query long, key long, score double"))
        nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        found = (pairs.join(first, "key").withColumn("turn", F.row_number().over(nearest))
                 .where(F.col("turn") <= neighbours + 1).select("query", "vec_id", "score"))
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return (queries.join(found, "query").where("query_id != vec_id").withColumn("rank", place)
                .where(F.col("rank") <= neighbours))

    found = durable(answers(routed))
    whole = found.where(F.col("rank") == min(neighbours, total - 1)).select("query_id")
    short = durable(queries.join(whole, "query_id", "left_anti")) if total > 1 else queries.limit(0)
    if not short.isEmpty():
        again = routed.join(short.select("query").distinct(), "query", "left_semi").withColumn("reach", F.lit(float("inf")))
        found = found.join(short, "query_id", "left_anti").unionByName(
            answers(again).join(short.select("query_id"), "query_id", "left_semi"))
    return found.select("query_id", "rank", "vec_id", "score")

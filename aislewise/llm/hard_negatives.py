"""Hard negatives for contrastive training: rows of another label that score
close to, but below, an anchor's true matches.

Candidates lie in Parquet blocks, each of one label, in the order of a Hilbert
curve through the vector space.  A zone map gives the smallest and largest value
of every dimension in a block.  Interval arithmetic on it bounds the scores that
an anchor can find there, so a block is read only for anchors whose score windows
it may reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.common import durable, prepare_workers
from aislewise.session import job_folder

BLOCK_ROWS = 1024
#: Anchors that one pass over the blocks searches for.
ANCHORS_PER_SCAN = 20_000
CELL_BITS = 2
PAIRS = 1 << 19
#: Components at or above this size could overflow a 64-bit score.
LARGEST = 1 << 28
NEVER = np.iinfo(np.int64).min

BLOCK = ("shelf int, label int, low array<long>, high array<long>, ids array<long>, vectors binary, "
         "anchors array<int>, reach array<long>")


def curve_places(cells: np.ndarray, bits: int = CELL_BITS) -> np.ndarray:
    """Place of each row of cell numbers on the Hilbert curve, as bytes that
    sort in the curve's order (Skilling's transform, on all rows at once)."""
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        top, below = 1 << bit, (1 << bit) - 1
        for axis in x:
            swap = np.where(axis & top, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(axis & top, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    order = np.arange(bits - 1, -1, -1)[:, None, None]
    return np.packbits((x[None] >> order & 1).reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def _write_blocks(batches: Iterator[pd.DataFrame], positives: int) -> Iterator[pd.DataFrame]:
    """Cut rows in curve order into blocks of one label.  For each anchor among
    them, ``reach`` is the score of its ``positives``-th best match in its own
    block, which better matches elsewhere have to reach."""
    def block(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.array(rows["vector"].tolist(), np.int64)
        anchors = np.flatnonzero(rows["asked"].to_numpy(bool))
        reach = np.full(len(anchors), NEVER)
        if len(rows) > positives:
            scores = products(x[anchors], x)
            scores[np.arange(len(anchors)), anchors] = NEVER
            reach = np.partition(scores, -positives, axis=1)[:, -positives]
        kind = np.int16 if np.abs(x).max() < 1 << 15 else np.int32
        return pd.DataFrame([{"shelf": rows["shelf"].iloc[0], "label": rows["label"].iloc[0], "low": x.min(axis=0),
                              "high": x.max(axis=0), "ids": rows["vec_id"].to_numpy(),
                              "vectors": x.astype(kind).tobytes(), "anchors": anchors, "reach": reach}])

    kept = None
    for batch in batches:
        kept = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        while len(kept) and (len(kept) > BLOCK_ROWS or kept["label"].iloc[0] != kept["label"].iloc[-1]):
            size = min(BLOCK_ROWS, int((kept["label"] == kept["label"].iloc[0]).sum()))
            yield block(kept.iloc[:size])
            kept = kept.iloc[size:].reset_index(drop=True)
    if kept is not None and len(kept):
        yield block(kept)


def _vectors(row) -> np.ndarray:
    kind = np.dtype(f"<i{len(row.vectors) // (len(row.ids) * len(row.low))}")
    return np.frombuffer(row.vectors, kind).reshape(len(row.ids), -1)


def _take_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            yield pd.DataFrame({"anchor_id": np.asarray(row.ids)[row.anchors], "label": row.label,
                                "reach": row.reach, "vector": list(_vectors(row)[row.anchors].astype(np.int64))})


class ScoreWindows:
    """A search for the best scores of each anchor within one or more windows,
    among rows of its own label or of all others."""

    def __init__(self, anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray, most: int, same_label: bool):
        self.ids, self.labels = anchors["anchor_id"].to_numpy(np.int64), anchors["label"].to_numpy()
        self.x = np.array(anchors["vector"].tolist(), np.int64)
        self.low, self.high, self.most, self.same = low, high, most, same_label

    def reaching(self, label: int, low: np.ndarray, high: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """Anchors that may find a score in one of their windows, at ``floor``
        or above, in a block with this label and zone map."""
        up, down = np.maximum(self.x, 0), np.minimum(self.x, 0)
        most = (products(up, high[None]) + products(down, low[None]))
        least = (products(up, low[None]) + products(down, high[None]))
        within = (most >= np.maximum(self.low, floor)) & (least <= self.high) & (self.low <= self.high)
        return np.flatnonzero(within.any(axis=1) & ((self.labels == label) == self.same))

    def useful_shelves(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floor = np.full(self.low.shape, NEVER)
        for batch in batches:
            yield pd.DataFrame({"shelf": sorted({
                row.shelf for row in batch.itertuples(index=False)
                if len(self.reaching(row.label, np.asarray(row.low), np.asarray(row.high), floor))})}, dtype=np.int32)

    def search(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best of all blocks of a task, by anchor and window."""
        count, windows = self.low.shape
        floor = np.full((count, windows), NEVER)
        found = tuple(np.empty(0, np.int64) for _ in range(3))  # window, score, id
        for batch in batches:
            for row in batch.itertuples(index=False):
                rows, ids = _vectors(row), np.asarray(row.ids)
                near = self.reaching(row.label, np.asarray(row.low), np.asarray(row.high), floor)
                step = max(1, PAIRS // len(ids))
                for a in range(0, len(near), step):
                    some = near[a:a + step]
                    scores = products(self.x[some], rows)
                    new = [found]
                    for w in range(windows):
                        fits = ((scores >= np.maximum(self.low, floor)[some, w, None])
                                & (scores <= self.high[some, w, None]) & (ids != self.ids[some, None]))
                        i, j = np.nonzero(fits)
                        new.append((some[i] * windows + w, scores[i, j], ids[j]))
                    found = self._best(*(np.concatenate(x) for x in zip(*new)))
                    self._raise_floor(floor, found)
        window, score, vec_id = found
        yield pd.DataFrame({"anchor": window // windows, "window": window % windows, "vec_id": vec_id, "score": score})

    def _best(self, window: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((vec_id, -score, window))
        ordered = window[order]
        order = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < self.most]
        return window[order], score[order], vec_id[order]

    def _raise_floor(self, floor: np.ndarray, found: tuple[np.ndarray, ...]) -> None:
        full = np.flatnonzero(np.arange(len(found[0])) - np.searchsorted(found[0], found[0]) == self.most - 1)
        floor.ravel()[found[0][full]] = found[1][full]


def vector_blocks(vectors: DataFrame, asked: Column, positives: int, scale: int) -> DataFrame:
    """Write the candidate blocks of ``vectors`` and read them back; a shelf
    holds neighbouring blocks of the curve."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fine = (vectors.where("vec_id is not null and label is not null and embedding is not null and size(embedding) > 0")
            .where(F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / scale, F.lit(False))))
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.struct(F.col("label").cast("int").alias("label"), "embedding")).alias("row"))
            .select("vec_id", "row.*").select("vec_id", "label", whole.alias("vector")))
    fine = durable(fine.withColumn("asked", F.coalesce(asked, F.lit(False))))
    sizes = fine.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.avg(F.aggregate("vector", F.lit(0.0), lambda t, x: t + x)).alias("sum"),
        F.avg(F.aggregate("vector", F.lit(0.0), lambda t, x: t + x.cast("double") * x)).alias("squares"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    size = usual["size"] if usual else 1
    mean = usual["sum"] / size if usual else 0.0
    spread = math.sqrt(max(usual["squares"] / size - mean * mean, 1.0)) if usual else 1.0

    @F.pandas_udf("binary")
    def place(rows: pd.Series) -> pd.Series:
        x = np.array(rows.tolist(), np.float64)
        cells = np.clip(np.floor((x - mean) / spread) + (1 << CELL_BITS - 1), 0, (1 << CELL_BITS) - 1)
        return pd.Series([p.tobytes() for p in curve_places(cells)])

    path = f"{job_folder(vectors.sparkSession, 'vector_blocks')}/blocks"
    (fine.where(F.size("vector") == size).withColumn("place", place("vector"))
     .repartitionByRange("label", "place", "vec_id").sortWithinPartitions("label", "place", "vec_id")
     .withColumn("shelf", F.spark_partition_id()).select("shelf", "label", "vec_id", "vector", "asked")
     .mapInPandas(lambda batches: _write_blocks(batches, positives), BLOCK)
     .write.partitionBy("shelf").parquet(path))
    return vectors.sparkSession.read.schema(BLOCK).parquet(path)


def _search_blocks(blocks: DataFrame, windows: ScoreWindows) -> DataFrame:
    """Search the shelves that zone maps leave in question; only those are read."""
    shared = blocks.sparkSession.sparkContext.broadcast(windows)
    zones = blocks.select("shelf", "label", "low", "high")
    shelves = [r.shelf for r in zones.mapInPandas(lambda b: shared.value.useful_shelves(b), "shelf int")
               .distinct().collect()]
    return (blocks.where(F.col("shelf").isin(shelves)).select("label", "low", "high", "ids", "vectors")
            .mapInPandas(lambda b: shared.value.search(b), "anchor int, window int, vec_id long, score long")
            .withColumn("rank", F.row_number().over(Window.partitionBy("anchor", "window")
                                                    .orderBy(F.desc("score"), "vec_id")))
            .where(F.col("rank") <= windows.most))


def mine_hard_negatives(vectors: DataFrame, asked: Column, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives of each row of ``vectors`` (``vec_id``, ``label``,
    ``embedding``) for which ``asked``, a condition on ``vec_id``, holds.

    Components are rounded down to whole steps of 1/``scale``, and a score is
    the inner product of these numbers.  An anchor's positives are its best
    ``positives`` other rows of the same label.  For each, the best ``negatives``
    rows of other labels follow whose score lies between the two ``percent`` of
    the positive's: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score``, ``negative_score``.  Ties go to the
    smaller ``vec_id``.  Results are exact.

    Rows with a null id or label, without a vector, with a null, non-finite or
    huge component (2^28 steps) or of another length than most take no part; of
    rows that share an id the smallest stays.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    blocks = vector_blocks(vectors, asked, positives, scale)
    anchors = durable(blocks.where(F.size("anchors") > 0).select("label", "low", "ids", "vectors", "anchors", "reach")
                      .mapInPandas(_take_anchors, "anchor_id long, label int, reach long, vector array<long>"))
    scans = math.ceil(anchors.count() / ANCHORS_PER_SCAN)
    mined = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                      "positive_score long, negative_score long")
    for scan in range(scans):
        some = anchors.where(F.pmod(F.xxhash64("anchor_id"), F.lit(scans)) == scan).toPandas()
        if some.empty:
            continue
        near = ScoreWindows(some, some["reach"].to_numpy(np.int64)[:, None],
                            np.full((len(some), 1), np.iinfo(np.int64).max), positives, True)
        best = _search_blocks(blocks, near).toPandas()
        low, high = np.zeros((2, len(some), positives), np.int64) + np.array([1, 0])[:, None, None]
        at = best["anchor"], best["rank"] - 1
        low[at], high[at] = -(-percent[0] * best["score"] // 100), percent[1] * best["score"] // 100
        pairs = spark.createDataFrame(pd.DataFrame({
            "anchor": best["anchor"], "window": best["rank"] - 1, "anchor_id": near.ids[best["anchor"]],
            "positive_id": best["vec_id"], "positive_score": best["score"]}),
            "anchor int, window int, anchor_id long, positive_id long, positive_score long")
        found = _search_blocks(blocks, ScoreWindows(some, low, high, negatives, False))
        mined = mined.unionByName(
            found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            .join(F.broadcast(pairs), ["anchor", "window"]).select(*mined.columns))
    return mined

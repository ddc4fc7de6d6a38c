"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree on at least one of 16 selections
of 28 bits.  They are dealt out by those selections, by more bits where very many
agree, and each share is searched with a hierarchical index in Gray order: neighbours in that order share long
bit patterns, which the upper nodes hold, so one comparison of two nodes
settles all pairs below them when the shared bits already differ too much.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.common import durable
from aislewise.llm.components import connected_components

BITS = 64
FAN = 4
FRONTIER = 1 << 15
#: Different fingerprints that are compared in one task.
GROUP_VALUES = 200_000


def fingerprint(text: str | None, width: int = 3) -> int:
    """SimHash of the ``width``-word shingles: a bit is set if it is set in
    over half of the shingles' hashes.  Without a word it is zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = words if width == 1 else map(b" ".join, zip(*(words[i:] for i in range(width))))
    if len(words) < width:
        shingles = [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id``, a hash of the text (``version``) and its signed 64-bit
    ``fingerprint`` for every whole text."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t if isinstance(t, str) else None, width) for t in texts),
                             np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("version"), simhash("text").alias("fingerprint"))


def finer_masks(mask: int, distance: int) -> list[int]:
    """Bit selections with those of ``mask`` and a share of the rest each.  Two
    values that agree on ``mask`` and differ in at most ``distance`` bits agree on
    at least one of them."""
    rest = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << b for n, b in enumerate(rest) if n * (distance + 1) // len(rest) == i)
            for i in range(distance + 1)]


def key_masks(distance: int) -> list[int]:
    """The selections that fingerprints are first dealt out by."""
    return [fine for coarse in finer_masks(0, distance) for fine in finer_masks(coarse, distance)]


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the Gray code sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over groups of fingerprints, each in Gray order.

    A node stands for up to ``FAN`` consecutive nodes of the level below within
    one group.  ``same`` marks the bits on which everything below agrees and
    ``bits`` holds their values.
    """

    def __init__(self, groups: np.ndarray, values: np.ndarray):
        order = np.lexsort((gray_rank(values), groups))
        self.order, self.values = order, values[order]
        groups = groups[order]
        self.bits, self.same = [self.values], [np.full(len(values), ~np.uint64(0))]
        self.first = []
        while len(groups) > 1 and (groups[1:] == groups[:-1]).any():
            start = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
            place = np.arange(len(groups)) - np.repeat(start, np.diff(np.append(start, len(groups))))
            first = np.flatnonzero(place % FAN == 0)
            ones = np.bitwise_and.reduceat(self.bits[-1], first)
            any_one = np.bitwise_or.reduceat(self.bits[-1], first)
            same = np.bitwise_and.reduceat(self.same[-1], first) & ~(ones ^ any_one)
            self.first.append(np.append(first, len(groups)))
            self.bits.append(ones & same)
            self.same.append(same)
            groups = groups[first]

    def links(self, distance: int) -> np.ndarray:
        """For each fingerprint, in the order given, the place of one it is
        linked with in its group, directly or over others."""
        root = np.arange(len(self.values))
        top = np.arange(len(self.bits[-1]))
        stack = [(len(self.bits) - 1, top, top)]
        while stack:
            level, a, b = stack.pop()
            if len(a) > FRONTIER:
                stack.append((level, a[FRONTIER:], b[FRONTIER:]))
                a, b = a[:FRONTIER], b[:FRONTIER]
            apart = (self.bits[level][a] ^ self.bits[level][b]) & self.same[level][a] & self.same[level][b]
            near = np.bitwise_count(apart) <= distance
            if level == 0:
                near &= root[a] != root[b]
                _union(root, a[near], b[near])
                continue
            a, b = a[near], b[near]
            first = self.first[level - 1]
            steps = np.arange(FAN)
            left = (first[a][:, None] + steps).repeat(FAN, axis=1)
            right = np.tile(first[b][:, None] + steps, (1, FAN))
            real = (left < first[a + 1][:, None]) & (right < first[b + 1][:, None])
            real &= (left < right) | ((left == right) & (level > 1))
            stack.append((level - 1, left[real], right[real]))
        out = np.empty(len(root), np.int64)
        out[self.order] = self.order[root]
        return out


def _union(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair, keeping every node linked to its root."""
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        np.minimum.at(root, high, low)
        while not np.array_equal(up := root[root], root):
            root[:] = up
        rest = root[a] != root[b]
        a, b = a[rest], b[rest]


def _link_groups(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Link the fingerprints of each key; rows come sorted by key."""

    def linked(keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        twin = np.zeros(len(keys) + 1, bool)
        twin[1:-1] = keys[1:] == keys[:-1]
        several = twin[1:] | twin[:-1]
        keys, values = keys[several], values[several]
        to = GrayIndex(keys, values.view(np.uint64)).links(distance) if len(keys) else keys
        moved = to != np.arange(len(to))
        return pd.DataFrame({"a": values[moved], "b": values[to[moved]]})

    keys, values = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for batch in batches:
        keys.append(batch["key"].to_numpy())
        values.append(batch["fingerprint"].to_numpy())
        if keys[-1][-1] == keys[0][0] if len(keys[0]) else keys[-1][-1] == keys[-1][0]:
            continue  # still within one key
        key, value = np.concatenate(keys), np.concatenate(values)
        cut = np.searchsorted(key, key[-1])
        yield linked(key[:cut], value[:cut])
        keys, values = [key[cut:]], [value[cut:]]
    yield linked(np.concatenate(keys), np.concatenate(values))


def link_fingerprints(values: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values
    which differ in at most ``distance`` bits, directly or over others.

    Where more than ``GROUP_VALUES`` agree on a selection, they are dealt out
    again by finer ones, which lose no link.  That happens three times at most, as
    only 2^15 values can then still agree."""
    def dealt(rows: DataFrame, masks: Column) -> DataFrame:
        rows = rows.select("fingerprint", F.explode(masks).alias("mask"))
        return rows.withColumn("key", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))))

    def signed(masks: Iterable[int]) -> list[int]:
        return [m - (m >> 63 << 64) for m in masks]

    def longs(masks: Iterable[int]) -> list[Column]:
        return [F.lit(m).cast("long") for m in signed(masks)]

    def linked(rows: DataFrame) -> DataFrame:
        return (rows.select("fingerprint", "key").repartition("key").sortWithinPartitions("key")
                .mapInPandas(lambda batches: _link_groups(batches, distance), "a long, b long"))

    masks = key_masks(distance)
    rows, found = dealt(values, F.array(*longs(masks))), []
    while True:
        crowded = durable(rows.groupBy("key", "mask").count().where(F.col("count") > GROUP_VALUES).select("key", "mask"))
        kinds = {r.mask % (1 << BITS) for r in crowded.select("mask").distinct().collect()}
        finer = {m: [f for f in finer_masks(m, distance) if f != m] for m in kinds if m.bit_count() + distance < BITS}
        if not finer:
            return reduce(DataFrame.unionByName, [*found, linked(rows)])
        again = crowded.where(F.col("mask").isin(signed(list(finer)))).select("key")
        found.append(linked(rows.join(again, "key", "left_anti")))
        next_masks = F.create_map(*[x for m, f in finer.items() for x in (*longs([m]), F.array(*longs(f)))])
        rows = dealt(durable(rows.join(again, "key", "left_semi")), next_masks[F.col("mask")])


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` reachable over such links, for
    every row of ``docs``.  Texts without a word, null ones included, have
    fingerprint zero and are linked like any other.  Repeated rows give
    repeated results.  A null ``doc_id`` never names a group, unless all of
    its ids are null.  Other columns are ignored.
    """
    every, groups = _groups(docs, width, distance)
    first = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(first, "root").select("fingerprint", "component_id")
    return (every.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def _groups(docs: DataFrame, width: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every document, and for each different one the
    smallest ``doc_id`` and the group's ``root``."""
    every = durable(fingerprints(docs, width))
    values = durable(every.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(link_fingerprints(values, distance))
    return every, (values.join(roots, values.fingerprint == roots.node, "left")
                   .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))


def keep_first_of_groups(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with
    the smallest ``doc_id``; a null ``doc_id`` comes last.

    Different texts with one ``doc_id`` are different documents.  Of rows that
    repeat both, one stays.
    """
    every, groups = _groups(docs, width, distance)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    first = every.join(groups.select("fingerprint", "root"), "fingerprint").groupBy("root").agg(F.min(place).alias("first"))
    kept = first.select(F.col("first.doc_id").alias("_kept_id"), F.col("first.version").alias("_version"))
    named = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.xxhash64("text") == F.col("_version")), "left_semi")
    turn = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id"))
    return named.withColumn("_turn", turn).where("_turn = 1").drop("_turn")

"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``MATCH`` bytes contains its anchor, the substring of
``ANCHOR`` bytes with the smallest hash, so equal strings have equal anchors.
Consecutive strings with one anchor form a stretch.  Stretches that recur as a
whole are found by their hashes.  The other stretches of a shared anchor, where
copies begin, end or differ, are compared in a family of suffix arrays: each new
batch is sorted and scanned against the existing levels, and levels of equal
size are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.common import durable
from aislewise.session import job_folder

MATCH = 400
ANCHOR = 64
SLICE = 1 << 21
BASE = 0x9E3779B97F4A7C15 | 1
#: Different stretches of one anchor that are compared in one task.
GROUP_STRETCHES = 20_000
#: Stands for a null id where documents are joined.
NO_ID = -(1 << 63)

_powers = _inverses = np.ones(1, np.uint64)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2^64."""
    global _powers, _inverses
    if len(_powers) < size:
        size = 1 << (size - 1).bit_length()
        _powers, _inverses = (
            np.multiply.accumulate(np.where(np.arange(size) == 0, np.uint64(1), np.uint64(base)))
            for base in (BASE, pow(BASE, -1, 1 << 64)))
    return _powers, _inverses


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class ByteHashes:
    """Hashes of any substring of a byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=self.sums[1:])

    def of(self, first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[first + size] - self.sums[first]) * self.inverse[first])

    def of_all(self, size: int) -> np.ndarray:
        """Hashes of the substrings of ``size`` bytes at every place."""
        count = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:count]) * self.inverse[:count])


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, from running minima
    within blocks of that width, forwards and backwards."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of the texts that lie end to end in ``data``: first string,
    number of strings, hash of the anchor and hash of all bytes touched."""
    none = (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    if len(data) < MATCH:
        return none
    hashes = ByteHashes(data)
    grams = hashes.of_all(ANCHOR)
    place_bits = np.uint64(24)  # a slice holds fewer than 2^24 bytes
    packed = (grams >> place_bits << place_bits) | np.arange(len(grams), dtype=np.uint64)
    anchor = (least_in_windows(packed, MATCH - ANCHOR + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
    start = np.arange(len(anchor))
    inside = np.searchsorted(ends, start, "right") == np.searchsorted(ends, start + MATCH - 1, "right")
    start, anchor = start[inside], anchor[inside]
    if not len(start):
        return none
    new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)))
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(start)))
    begin = start[first]
    return begin, count, grams[anchor[first]], hashes.of(begin, count + MATCH - 1)


def _find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found(parts: list[tuple]) -> pd.DataFrame:
        data = np.frombuffer(b"".join(p[3] for p in parts), np.uint8)
        ends = np.cumsum([len(p[3]) for p in parts])
        begin, count, anchor, content = stretches(data, ends)
        part = np.searchsorted(ends, begin, "right")
        offset = np.array([p[2] for p in parts]) - np.concatenate(([0], ends[:-1]))
        return pd.DataFrame({"id_key": np.array([p[0] for p in parts], np.int64)[part],
                             "version": np.array([p[1] for p in parts], np.int64)[part],
                             "first": begin + offset[part], "size": count.astype(np.int32),
                             "anchor": anchor.view(np.int64), "content": content.view(np.int64)})

    for batch in batches:
        parts, size = [], 0
        for id_key, version, text in zip(batch["id_key"], batch["version"], batch["text"]):
            raw = text.encode("utf-8", "replace")
            for at in range(0, max(1, len(raw) - MATCH + 1), SLICE):
                piece = raw[at:at + SLICE + MATCH - 1]
                if size + len(piece) > 2 * SLICE and parts:
                    yield found(parts)
                    parts, size = [], 0
                parts.append((id_key, version, at, piece))
                size += len(piece)
        if parts:
            yield found(parts)


class SuffixLevels:
    """Sorted arrays of the suffixes of one anchor's stretches, in levels of
    doubling size.

    Only equality over ``MATCH`` bytes counts, so suffixes are sorted by the
    hash of that many.  ``repeated`` marks those met more than once.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.empty(0, bool)

    def add(self, suffixes: np.ndarray) -> None:
        numbers = np.arange(len(suffixes)) + len(self.repeated)
        self.repeated = np.concatenate([self.repeated, np.zeros(len(suffixes), bool)])
        order = np.argsort(suffixes, kind="stable")
        level = suffixes[order], numbers[order]
        self._mark(level)
        for other in self.levels:
            self._scan(level, other)
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            keys, own = (np.concatenate(x) for x in zip(self.levels.pop(), level))
            order = np.argsort(keys, kind="stable")  # merges the two sorted runs
            level = keys[order], own[order]
        self.levels.append(level)

    def _mark(self, level: tuple[np.ndarray, np.ndarray]) -> None:
        keys, own = level
        same = np.flatnonzero(keys[1:] == keys[:-1])
        self.repeated[own[same]] = self.repeated[own[same + 1]] = True

    def _scan(self, new: tuple[np.ndarray, np.ndarray], old: tuple[np.ndarray, np.ndarray]) -> None:
        for (keys, own), (others, _) in ((new, old), (old, new)):
            if len(others):
                at = np.minimum(np.searchsorted(others, keys), len(others) - 1)
                self.repeated[own[others[at] == keys]] = True


def _deal_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each share of a common anchor the hashes of its own strings, so that
    a stretch isn't copied to every share.  Other stretches pass as they are."""
    for batch in batches:
        wide = batch["shares"] > 1
        yield batch[~wide].drop(columns="shares").assign(share=0, starts=None, hashes=None)
        rows = []
        for row in batch[wide].itertuples(index=False):
            hashes = ByteHashes(np.frombuffer(row.bytes, np.uint8)).of_all(MATCH)
            share = hashes % np.uint64(row.shares)
            order = np.argsort(share, kind="stable")
            kinds, begin = np.unique(share[order], return_index=True)
            rows += [(row.id_key, row.version, row.first, row.anchor, None, int(k), own.astype(np.int32).tobytes(),
                      hashes[own].tobytes()) for k, own in zip(kinds, np.split(order, begin[1:]))]
            if len(rows) > 10_000:
                yield pd.DataFrame(rows, columns=DEALT)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=DEALT)


DEALT = ["id_key", "version", "first", "anchor", "bytes", "share", "starts", "hashes"]


def _strings(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of some stretches: how many each has, their places in it, and
    their hashes."""
    if part["shared"].iloc[0]:
        starts = np.frombuffer(b"".join(part["starts"]), np.int32)
        return part["starts"].map(len).to_numpy() // 4, starts, np.frombuffer(b"".join(part["hashes"]), np.uint64)
    sizes = part["bytes"].map(len).to_numpy()
    counts = sizes - MATCH + 1
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = ByteHashes(np.frombuffer(b"".join(part["bytes"]), np.uint8))
    return counts, starts, hashes.of(np.repeat(np.cumsum(sizes) - sizes, counts) + starts, MATCH)


def _compare_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated strings of each stretch; rows come sorted by anchor and share.

    The anchor's place in a group is part of each suffix's sort key, so one
    family serves all groups of a batch and only the last group stays open."""
    columns = ["id_key", "version", "first"]
    levels, rows, group = SuffixLevels(), [], None

    def result() -> Iterator[pd.DataFrame]:
        if rows:
            places, counts, starts = (np.concatenate(x) for x in zip(*rows))
            hit = np.flatnonzero(levels.repeated)
            owner = np.repeat(np.arange(len(counts)), counts)[hit]
            begin = places[owner, 2] + starts[hit]
            new = np.concatenate(([True], (owner[1:] != owner[:-1]) | (begin[1:] != begin[:-1] + 1)))[:len(hit)]
            first = np.flatnonzero(new)
            out = pd.DataFrame(places[owner[first]], columns=columns)
            out["first"], out["size"] = begin[first], np.diff(np.append(first, len(hit))).astype(np.int32)
            yield out

    for batch in batches:
        keys = list(zip(batch["anchor"], batch["share"]))
        batch["shared"] = batch["hashes"].notna()
        edge = next((i for i, k in enumerate(keys) if k != group), len(keys))
        last = next(i for i in range(len(keys), -1, -1) if i == 0 or keys[i - 1] != keys[-1])
        for a, b in ((0, edge), (edge, last), (max(edge, last), len(keys))):
            if a >= b:
                continue
            if a >= edge:
                yield from result()
                levels, rows = SuffixLevels(), []
            part = batch.iloc[a:b]
            # Anchors with shares bring hashes, the others bytes.
            for some in (part[part["shared"]], part[~part["shared"]]):
                if len(some):
                    counts, starts, own = _strings(some)
                    anchors = some["anchor"].to_numpy(np.int64).view(np.uint64)
                    levels.add(own ^ np.repeat(anchors, counts))
                    rows.append((some[columns].to_numpy(np.int64), counts, starts))
        group = keys[-1]
    yield from result()


def repeated_strings(texts: DataFrame) -> DataFrame:
    """Where strings of ``MATCH`` bytes begin that also begin elsewhere.

    ``texts`` has ``id_key``, ``version`` and ``text``; each row of the result
    names ``size`` consecutive places from ``first`` on."""
    spark = texts.sparkSession
    path = f"{job_folder(spark, 'stretches')}/all"
    long_texts = texts.where(F.octet_length("text") >= MATCH)
    long_texts.mapInPandas(_find_stretches, "id_key long, version long, first long, size int, anchor long, "
                                       "content long").write.parquet(path)
    every = spark.read.parquet(path)
    place = F.struct("id_key", "version", "first", "size")
    kinds = every.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(place).alias("place"))
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("times").alias("most"))
    shared = shared.where("kinds > 1 or most > 1")
    kinds = durable(kinds.join(shared, "anchor").select("anchor", "content", "times", "place.*", "kinds"))
    whole = (every.join(kinds.where("times > 1").select("anchor", "content"), ["anchor", "content"])
             .select("id_key", "version", "first", "size"))
    wanted = (kinds.where("kinds > 1").groupBy("id_key", "version")
              .agg(F.collect_list(F.struct("anchor", "first", "size", "kinds")).alias("wanted")))
    cut = F.transform("wanted", lambda w: F.struct(
        w["anchor"].alias("anchor"), w["first"].alias("first"), w["kinds"].alias("kinds"),
        F.substring(F.col("raw"), (w["first"] + 1).cast("int"), w["size"] + MATCH - 1).alias("bytes")))
    shares = F.ceil(F.col("kinds") / GROUP_STRETCHES).cast("int")
    parts = (texts.join(wanted, ["id_key", "version"]).withColumn("raw", F.col("text").cast("binary"))
             .select("id_key", "version", F.explode(cut).alias("cut")).select("id_key", "version", "cut.*")
             .select("id_key", "version", "first", "anchor", "bytes", shares.alias("shares")))
    schema = ("id_key long, version long, first long, anchor long, bytes binary, share int, starts binary, "
              "hashes binary")
    if kinds.where(F.col("kinds") > GROUP_STRETCHES).isEmpty():
        nothing = F.lit(None).cast("binary")
        parts = parts.drop("shares").withColumns({"share": F.lit(0), "starts": nothing, "hashes": nothing})
    else:
        parts = parts.mapInPandas(_deal_strings, schema)
    parts = parts.repartition("anchor", "share").sortWithinPartitions("anchor", "share")
    partly = parts.mapInPandas(_compare_stretches, "id_key long, version long, first long, size int")
    return whole.unionByName(partly)


def _cut(texts: pd.Series, firsts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
    """Take out every byte that a repeated string covers."""
    out = []
    for text, first, size in zip(texts, firsts, sizes):
        raw = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if first is None or not len(first):
            out.append((len(raw), 0, 0, raw))
            continue
        order = np.argsort(first)
        begin = np.asarray(first)[order]
        end = np.maximum.accumulate(begin + np.asarray(size)[order] + MATCH - 1)
        new = np.concatenate(([True], begin[1:] > end[:-1]))
        begin, end = begin[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]
        kept = b"".join(raw[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(raw)]))
        out.append((len(raw), len(raw) - len(kept), len(begin), kept))
    return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Take every byte out of each text that lies in a string of 400 bytes
    which also begins anywhere else, in the same or another document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs
    removed) and ``kept``, the remaining bytes, for every row.  Texts are UTF-8;
    a cut may fall within a character.  Null texts count as empty.  A repeated
    row is another document, so both lose what they share; overlapping
    repetitions count.  Strings are judged on the texts as given.  Other columns
    are ignored.
    """
    # Both joins with the texts use these columns only, so that Spark deals the texts out once.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id_key"),
                        F.xxhash64("text").alias("version"), "text")
    found = repeated_strings(texts)
    found = found.groupBy("id_key", "version").agg(F.collect_list(F.struct("first", "size")).alias("found"))
    cut = F.pandas_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept binary")
    return (texts.join(found, ["id_key", "version"], "left")
            .select(F.nullif("id_key", F.lit(NO_ID)).alias("doc_id"),
                    cut("text", "found.first", "found.size").alias("cut"))
            .select("doc_id", "cut.*"))

"""Ranked search by words over a whole corpus: Block-Max MaxScore.

Documents are indexed in segments of bounded size.  A segment keeps, for each
term, its postings in compressed blocks and for each block the largest term
frequencies with the shortest documents that have them.  A search reads a
query's lists in order of their best possible score.  Once lists with low bounds
can't lift a new document into the results, only documents already met are looked
up in them, and a block is unpacked only if its own bound leaves one a chance.
The best documents of all segments are merged.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.common import prepare_workers
from aislewise.session import job_folder

#: Letters, digits and everything beyond ASCII; only A-Z are lower-cased.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
BLOCK = 128
#: A segment is closed at this many postings or words.
SEGMENT_POSTINGS, SEGMENT_WORDS = 1 << 21, 1 << 24
#: Frequencies from here on share one bound in a block.
CLASSES = 4
FAR = np.iinfo(np.int32).max
#: Query text, in characters, that one pass over the index searches for.
QUERY_CHARS_PER_SCAN = 4_000_000

SEGMENT = ("docs array<long>, lengths array<int>, n_docs long, n_words long, terms array<string>, "
           "counts array<int>, places binary, shortest binary, most binary, postings binary")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall(text.translate(LOWER)) if isinstance(text, str) else []


def pack_block(docs: np.ndarray, times: np.ndarray) -> bytes:
    """A block of postings: a byte for the width of the gaps between document
    numbers, one for that of the frequencies, then both in that width."""
    parts = []
    for values in (np.diff(docs, prepend=0), times):
        top = int(values.max())
        width = 1 if top < 1 << 8 else 2 if top < 1 << 16 else 4
        parts.append((width, values.astype(f"<u{width}").tobytes()))
    return bytes(width for width, _ in parts) + b"".join(data for _, data in parts)


def unpack_block(data: memoryview) -> tuple[np.ndarray, np.ndarray]:
    """Document numbers and frequencies of a block."""
    gaps, times = data[0], data[1]
    size = (len(data) - 2) // (gaps + times)
    return (np.cumsum(np.frombuffer(data, f"<u{gaps}", size, 2), dtype=np.int64),
            np.frombuffer(data, f"<u{times}", size, 2 + gaps * size).astype(np.int64))


class SegmentWriter:
    """Collects documents and turns them into index segments."""

    def __init__(self, wanted: set[str] | None):
        self.wanted = wanted
        self.clear()

    def clear(self) -> None:
        self.ids, self.lengths, self.words = [], [], 0
        self.numbers: dict[str, int] = {}
        self.owners, self.terms, self.times = [], [], []

    def add(self, doc_id: int, text: str | None) -> None:
        words = terms_of(text)
        if not words:
            return
        counts = Counter(words)
        found = counts if self.wanted is None else counts.keys() & self.wanted
        if found:
            numbers = self.numbers
            self.terms += [numbers.setdefault(t, len(numbers)) for t in found]
            self.times += [counts[t] for t in found]
            self.owners += [len(self.ids)] * len(found)
        self.ids.append(doc_id)
        self.lengths.append(len(words))
        self.words += len(words)

    def full(self) -> bool:
        return len(self.terms) >= SEGMENT_POSTINGS or self.words >= SEGMENT_WORDS

    def segment(self) -> dict:
        """The collected documents as a row; the writer starts anew."""
        lengths = np.array(self.lengths, np.int64)
        terms = np.array(self.terms, np.int64)
        order = np.argsort(terms, kind="stable")
        docs, times = (np.array(x, np.int64)[order] for x in (self.owners, self.times))
        counts = np.bincount(terms, minlength=len(self.numbers))
        firsts = np.concatenate(([0], np.cumsum(counts)))
        cuts = [np.arange(a, b, BLOCK) for a, b in zip(firsts[:-1], firsts[1:])]
        cuts = np.concatenate(cuts) if cuts else np.empty(0, np.int64)
        ends = np.minimum(np.append(cuts[1:], len(docs)), len(docs))
        shortest = np.full((len(cuts), CLASSES), FAR, np.int32)
        most = np.zeros(len(cuts), np.int32)
        if len(cuts):
            for c in range(CLASSES):
                here = times == c + 1 if c < CLASSES - 1 else times >= CLASSES
                shortest[:, c] = np.minimum.reduceat(np.where(here, lengths[docs], FAR), cuts)
            most = np.maximum.reduceat(times, cuts).astype(np.int32)
        blocks = [pack_block(docs[a:b], times[a:b]) for a, b in zip(cuts.tolist(), ends.tolist())]
        places = np.concatenate(([0], np.cumsum([len(b) for b in blocks]))).astype(np.int64)
        row = {"docs": self.ids, "lengths": self.lengths, "n_docs": len(self.ids), "n_words": self.words,
               "terms": list(self.numbers), "counts": counts.astype(np.int32), "places": places.tobytes(),
               "shortest": shortest.tobytes(), "most": most.tobytes(), "postings": b"".join(blocks)}
        self.clear()
        return row


def index_documents(docs: DataFrame, terms=None) -> DataFrame:
    """Index segments of ``docs`` (``doc_id``, ``text``), written to shared storage.

    With ``terms``, a broadcast set, only their postings are kept, which is all
    that known queries need; lengths and totals still cover every word.  Rows
    without an id or any term are left out; each other row is a document, even
    if it repeats one."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = SegmentWriter(None if terms is None else terms.value)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                writer.add(doc_id, text)
                if writer.full():
                    yield pd.DataFrame([writer.segment()])
        if writer.ids:
            yield pd.DataFrame([writer.segment()])

    path = f"{job_folder(docs.sparkSession, 'word_index')}/segments"
    (docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
     .mapInPandas(write, SEGMENT).write.parquet(path))
    return docs.sparkSession.read.parquet(path)


class Weights:
    """What a score needs to know of the whole corpus."""

    def __init__(self, n_docs: int, n_words: int, holders: dict[str, int]):
        self.n_docs, self.n_words = n_docs, n_words
        self.terms = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holders.items()}

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """A document's length against the mean, a half of it counted."""
        return 50 + 50 * lengths.astype(np.int64) * self.n_docs // self.n_words

    @staticmethod
    def saturated(times: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * times // (1000 * times + 20 * norms)


class SegmentReader:
    """One segment, with the bounds of its lists and blocks under ``weights``."""

    def __init__(self, row, weights: Weights):
        self.weights = weights
        self.docs = np.asarray(row.docs, np.int64)
        self.norms = weights.norms(np.asarray(row.lengths))
        self.postings, self.places = memoryview(row.postings), np.frombuffer(row.places, np.int64)
        shortest = np.frombuffer(row.shortest, np.int32).reshape(-1, CLASSES)
        times = np.tile(np.arange(1, CLASSES + 1), (len(shortest), 1))
        times[:, -1] = np.maximum(np.frombuffer(row.most, np.int32), 1)
        bounds = np.where(shortest < FAR, weights.saturated(times, weights.norms(shortest)), 0)
        self.bounds = bounds.max(axis=1) if len(bounds) else np.empty(0, np.int64)
        ends = np.cumsum(-(-np.asarray(row.counts, np.int64) // BLOCK))
        self.lists = {t: (a, b) for t, a, b in zip(row.terms, [0, *ends[:-1].tolist()], ends.tolist())}
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.starts: dict[str, np.ndarray] = {}

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Document numbers of a block and their scores before the weight."""
        if number not in self.open:
            docs, times = unpack_block(self.postings[self.places[number]:self.places[number + 1]])
            self.open[number] = docs, self.weights.saturated(times, self.norms[docs])
        return self.open[number]

    def first_docs(self, term: str) -> np.ndarray:
        """The first document of each block of a list, read without unpacking it."""
        if term not in self.starts:
            a, b = self.lists[term]
            self.starts[term] = np.array([int.from_bytes(
                self.postings[p + 2:p + 2 + self.postings[p]], "little") for p in self.places[a:b].tolist()])
        return self.starts[term]

    def search(self, terms: list[str], most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the segment's best ``most`` documents with a score
        of at least ``least``, and all that tie with the last of them."""
        known = []
        for t in terms:
            weight = self.weights.terms.get(t, 0)
            if weight > 0 and t in self.lists:
                a, b = self.lists[t]
                known.append((weight * int(self.bounds[a:b].max()), weight, t))
        known.sort(reverse=True)
        left = np.append(np.cumsum([bound for bound, _, _ in known][::-1])[::-1], 0)
        scores = np.zeros(len(self.docs), np.int64)
        turn = 0
        # Essential lists: a document that is in none of them can't reach the results.
        while turn < len(known) and left[turn] >= least:
            _, weight, term = known[turn]
            for number in range(*self.lists[term]):
                docs, worth = self.block(number)
                scores[docs] += weight * worth
            turn += 1
            least = max(least, self._last(scores, most))
        met = np.flatnonzero((scores > 0) & (scores + left[turn] >= least))
        for place in range(turn, len(known)):
            _, weight, term = known[place]
            first, last = self.lists[term]
            at = np.searchsorted(self.first_docs(term), met, "right") - 1
            bound = np.where(at < 0, 0, weight * self.bounds[first:last][np.maximum(at, 0)])
            hopeful = scores[met] + bound + left[place + 1] >= least
            met, at = met[hopeful], at[hopeful]
            for number in np.unique(at[at >= 0]).tolist():
                docs, worth = self.block(first + number)
                mine = met[at == number]
                where = np.minimum(np.searchsorted(docs, mine), len(docs) - 1)
                scores[mine] += weight * np.where(docs[where] == mine, worth[where], 0)
            least = max(least, self._last(scores[met], most))
            met = met[scores[met] + left[place + 1] >= least]
        met = met[scores[met] >= max(least, self._last(scores[met], most))]
        return self.docs[met], scores[met]

    @staticmethod
    def _last(scores: np.ndarray, most: int) -> int:
        """A score that the best ``most`` documents reach, at least 1."""
        return max(1, int(np.partition(scores, -most)[-most])) if len(scores) >= most else 1


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:most]
    return ids[order], scores[order]


def _search_segments(batches: Iterator[pd.DataFrame], queries: list[list[str]], weights: Weights,
                     most: int) -> Iterator[pd.DataFrame]:
    """The best documents of all segments of a task for each query; what is
    found in one segment raises the bar for the next."""
    heaps = [(np.empty(0, np.int64),) * 2] * len(queries)
    for batch in batches:
        for row in batch.itertuples(index=False):
            reader = SegmentReader(row, weights)
            for q, terms in enumerate(queries):
                ids, scores = heaps[q]
                found = reader.search(terms, most, int(scores[-1]) if len(scores) == most else 1)
                heaps[q] = _best(*(np.concatenate(x) for x in zip((ids, scores), found)), most)
    sizes = [len(ids) for ids, _ in heaps]
    yield pd.DataFrame({"query": np.repeat(np.arange(len(queries)), sizes),
                        "doc_id": np.concatenate([ids for ids, _ in heaps]),
                        "score": np.concatenate([scores for _, scores in heaps])})


def search_index(index: DataFrame, queries: dict[int, list[str]], most: int = 50) -> DataFrame:
    """The ``most`` best documents of an index for each query, given as terms
    by ``item_id``: ``item_id``, ``rank``, ``doc_id``, ``score``."""
    spark = index.sparkSession
    keys = list(queries)
    wanted = spark.createDataFrame([(t,) for t in sorted({t for q in queries.values() for t in q})], "term string")
    total = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    holders = (index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
               .groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("n"))
               .join(F.broadcast(wanted), "term").toPandas())
    shared = spark.sparkContext.broadcast((list(queries.values()), Weights(
        total[0] or 0, total[1] or 0, dict(zip(holders["term"], holders["n"].tolist())))))
    names = spark.createDataFrame(list(enumerate(keys)), "query int, item_id long")
    found = index.mapInPandas(lambda batches: _search_segments(batches, *shared.value, most),
                              "query int, doc_id long, score long")
    place = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` documents that best match each item: ``item_id``, ``rank``
    from 1, ``doc_id``, ``score``.

    A document gains from each of an item's terms that it holds: more for terms
    that few documents hold, for repeated ones and in a short document.  Scores
    are whole numbers above 0; ties go to the smaller ``doc_id``.  Texts are
    searched whole.  Documents without an id, text or term take no part; a
    repeated row is another document, with the same score.  Rows of one item
    count as one text, and items without an id or term find nothing.  A large
    set of items is searched for in several passes.  Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    scans = max(1, math.ceil(size / QUERY_CHARS_PER_SCAN))
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for scan in range(scans):
        queries: dict[int, set[str]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(scans)) == scan).toLocalIterator():
            queries.setdefault(row.item_id, set()).update(terms_of(row.text))
        asked = {item: sorted(terms) for item, terms in sorted(queries.items()) if terms}
        if asked:
            index = index_documents(docs, spark.sparkContext.broadcast(set().union(*asked.values())))
            found = found.unionByName(search_index(index, asked, most))
    return found

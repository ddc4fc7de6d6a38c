"""Training documents that hold test items, copied or edited.

Runs of two or three words that are rare in the corpus seed candidate places in
each document; Smith-Waterman alignment of words then scores how much of the test
item stands there, through changed, added and missing words.  An item counts as
found when a large share of it is there, or a stretch too long for chance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Chinese, Japanese, Thai, Lao, Burmese and Khmer put no spaces between words;
#: there each character counts as one.
UNSPACED = (r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u2FDF\u3005-\u3007\u3040-\u30FF\u3400-\u4DBF"
            r"\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9D\U00020000-\U0003FFFF")
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
SEED_WORDS = (2, 3)
#: Stands for the third word in the key of a run of two.
NO_WORD = (1 << 21) - 1
MATCH, MISMATCH, GAP = 2, -1, -1
CELLS = 1 << 19
#: Text of test items, in characters, that one scan of the documents searches
#: for; a larger benchmark is searched in several scans.
ITEM_CHARS_PER_SCAN = 20_000_000


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if isinstance(text, str) else []


class TestItems:
    """Test items as word numbers, with an index of their rare word runs.

    ``keys`` holds the runs in sorted order; the run at ``keys[i]`` begins at
    word ``places[i]`` of item ``owners[i]``.
    """

    __test__ = False  # not a test case, whatever collects classes by name

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.numbers, self.words = [], {}, []
        for item_id, text in zip(ids, texts):
            words = words_of(text)
            if len(words) >= SEED_WORDS[0]:
                self.ids.append(item_id)
                self.words.append(np.array([self.numbers.setdefault(w, len(self.numbers))
                                            for w in words], np.int64))

    def choose_seeds(self, counts: np.ndarray, total: int, chance: float) -> None:
        """Keep the runs expected at less than ``chance`` of all words, a
        hundredth of it for two words, if words came independently; an item
        without such a run keeps all of its longest ones."""
        share = np.maximum(counts, 1) / max(total, 1)
        keys, owners, places = [], [], []
        for item, words in enumerate(self.words):
            kept = []
            for size in SEED_WORDS:
                if len(words) >= size:
                    likely = np.prod([share[words[i:len(words) - size + 1 + i]] for i in range(size)], axis=0)
                    kept.append((size, np.flatnonzero(likely < chance * 100.0 ** (size - SEED_WORDS[-1]))))
            if not any(len(at) for _, at in kept):
                size = min(len(words), SEED_WORDS[-1])
                kept = [(size, np.arange(len(words) - size + 1))]
            for size, at in kept:
                keys.append(self.runs(words, size)[at])
                owners.append(np.full(len(at), item))
                places.append(at)
        self.keys, self.owners, self.places = (np.concatenate(x) if x else np.empty(0, np.int64)
                                               for x in (keys, owners, places))
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.owners, self.places = self.keys[order], self.owners[order], self.places[order]

    def number(self, text: str | None) -> np.ndarray:
        """Word numbers of a document, -1 for words that no item has."""
        words = words_of(text)
        get = self.numbers.get
        return np.fromiter((get(w, -1) for w in words), np.int64, len(words))

    @staticmethod
    def runs(words: np.ndarray, size: int) -> np.ndarray:
        """A 63-bit key for each run of two or three word numbers; -1 where one
        of them is unknown."""
        last = len(words) - size + 1
        a, b, c = words[:last], words[1:last + 1], words[2:] if size == 3 else np.int64(NO_WORD)
        return np.where((a | b | c) < 0, -1, (a << 42) | (b << 21) | c)

    def candidates(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """``(item, first, last + 1)``: places of a document to align."""
        if not len(self.keys):
            return []
        sizes = [size for size in SEED_WORDS if len(words) >= size]
        runs = np.concatenate([np.empty(0, np.int64), *(self.runs(words, size) for size in sizes)])
        at = np.concatenate([np.empty(0, np.int64), *(np.arange(len(words) - size + 1) for size in sizes)])
        known = np.flatnonzero(runs >= 0)
        low = np.searchsorted(self.keys, runs[known])
        hit = known[self.keys[np.minimum(low, len(self.keys) - 1)] == runs[known]]
        if not len(hit):
            return []
        low, high = np.searchsorted(self.keys, runs[hit]), np.searchsorted(self.keys, runs[hit], "right")
        hit = at[hit]
        entry = np.repeat(low, high - low) + _counted(high - low)
        item, begin = self.owners[entry], np.repeat(hit, high - low) - self.places[entry]
        order = np.lexsort((begin, item))
        item, begin = item[order], begin[order]
        size = np.array([len(self.words[i]) for i in item])
        apart = (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > size[1:] // 2)
        first = np.flatnonzero(np.concatenate(([True], apart)))
        last = np.append(first[1:], len(item)) - 1
        slack = size[first] // 4 + 2
        return list(zip(item[first].tolist(), np.maximum(begin[first] - slack, 0).tolist(),
                        np.minimum(begin[last] + size[first] + slack, len(words)).tolist()))

    def search(self, texts: pd.Series, least: float, least_words: int) -> pd.DataFrame:
        """Item ids and scores found in each text: scores of at least
        ``least``, or worth ``least_words`` copied words."""
        places, cuts = [], []
        for row, text in enumerate(texts):
            words = self.number(text)
            for item, a, b in self.candidates(words):
                places.append((row, item))
                cuts.append(words[a:b])
        scores = align([self.words[i] for _, i in places], cuts)
        best: dict[tuple[int, int], float] = {}
        for place, score in zip(places, scores.tolist()):
            if score >= least or round(score * len(self.words[place[1]]), 6) >= least_words:
                best[place] = max(score, best.get(place, 0.0))
        found = [([], []) for _ in range(len(texts))]
        for (row, item), score in sorted(best.items()):
            found[row][0].append(self.ids[item])
            found[row][1].append(score)
        return pd.DataFrame({"item_ids": [f[0] for f in found], "scores": [f[1] for f in found]})


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of the sizes in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def align(items: list[np.ndarray], cuts: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each item with its cut of a document, as a
    share of the score of an exact copy."""
    out = np.zeros(len(items))
    order = sorted(range(len(items)), key=lambda i: (len(cuts[i]), len(items[i])))
    while order:
        width = max(1, len(cuts[order[-1]]))
        some, order = order[-max(1, CELLS // width):], order[:-max(1, CELLS // width)]
        height = max(len(items[i]) for i in some)
        item, cut = np.full((len(some), height), -2), np.full((len(some), width), -3)
        for row, i in enumerate(some):
            item[row, :len(items[i])] = items[i]
            cut[row, :len(cuts[i])] = cuts[i]
        steps = -GAP * np.arange(width + 1)
        best, above = np.zeros(len(some), np.int64), np.zeros((len(some), width + 1), np.int64)
        for k in range(height):
            now = np.maximum(above + GAP, 0)
            now[:, 1:] = np.maximum(now[:, 1:], above[:, :-1]
                                    + np.where(item[:, k, None] == cut, MATCH, MISMATCH))
            above = np.maximum.accumulate(now + steps, axis=1) - steps  # gaps along the document
            best = np.maximum(best, above.max(axis=1))
        out[some] = best / (MATCH * np.array([len(items[i]) for i in some]))
    return out


def _count_words(batches: Iterator[pd.DataFrame], items: TestItems) -> Iterator[pd.DataFrame]:
    counts = np.zeros(len(items.numbers) + 1, np.int64)
    for batch in batches:
        for text in batch["text"]:
            counts += np.bincount(items.number(text) + 1, minlength=len(counts))
    yield pd.DataFrame({"word": np.arange(len(counts)) - 1, "n": counts})


def find_test_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.5,
                    chance: float = 1e-6, least_words: int = 50) -> DataFrame:
    """Add ``item_ids`` and ``scores`` to ``docs``: the items of ``benchmark``
    (``item_id``, ``text``) found in each whole text.

    A score is the alignment's share of an exact copy's, the best for each
    item.  Kept are scores of at least ``least`` and, as a long item may be
    copied in part, alignments worth ``least_words`` copied words or more,
    whatever share of the item that is.  Words are compared in
    lower case without punctuation.  Null and empty texts hold no item; items
    that are null or a single word are not searched for.  In scripts without
    spaces each character is a word.
    Repeated rows give repeated results, equal items each their own.  Existing
    columns of these names are replaced; all others pass through.
    """
    names = ["item_ids", "scores"]
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    items = (benchmark.where("text is not null and item_id is not null")
             .select(F.col("item_id").cast("long"), "text").distinct())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    scans = max(1, math.ceil(size / ITEM_CHARS_PER_SCAN))
    found = []
    for scan in range(scans):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == scan).orderBy("item_id", "text").toPandas()
        found.append(_searcher(docs, TestItems(block["item_id"].tolist(), block["text"].tolist()),
                               least, chance, least_words)("text").alias(f"_found{scan}"))
    searched = docs.select(*rest, *found)
    return searched.select(*rest, *[F.concat(*[F.col(f"_found{i}.{n}") for i in range(scans)]).alias(n)
                                    for n in names])


def _searcher(docs: DataFrame, items: TestItems, least: float, chance: float, least_words: int):
    context = docs.sparkSession.sparkContext
    plain = context.broadcast(items)
    counted = (docs.select("text")
               .mapInPandas(lambda batches: _count_words(batches, plain.value), "word long, n long")
               .groupBy("word").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(len(items.numbers) + 1, np.int64)
    counts[counted["word"].to_numpy(np.int64) + 1] = counted["n"]
    items.choose_seeds(counts[1:], int(counts.sum()), chance)
    shared = context.broadcast(items)

    @F.pandas_udf("item_ids array<long>, scores array<double>")
    def search(texts: pd.Series) -> pd.DataFrame:
        return shared.value.search(texts, least, least_words)

    return search

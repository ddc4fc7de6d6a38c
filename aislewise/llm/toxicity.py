"""Toxic documents by logistic regression over hashed word patterns.

Single words, neighbouring pairs and pairs with one word between them are
hashed to a fixed number of places.  FTRL-proximal learning gives each place its
own rate and sets most weights to exactly zero, so the model stays small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.common import durable

PLACE_BITS = 20
#: Most labelled documents that a model is fitted on, chosen by a hash of
#: their ids; their features take about 5 KB each on the driver.
FIT_ROWS = 20_000
#: The driver holds this much of the sample at most.
FIT_BYTES = 400 << 20
REMEMBERED_WORDS = 500_000

_hashes: dict[str, int] = {}


def word_hashes(words: list[str]) -> np.ndarray:
    """Hash of each word without punctuation around it; common words are
    remembered by each Python worker."""
    if len(_hashes) > REMEMBERED_WORDS:
        _hashes.clear()
    for word in [w for w in set(words) if w not in _hashes]:
        _hashes[word] = xxhash.xxh64_intdigest(word.strip(".,;:!?\"'()[]{}#$%&*|-") or word)
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def features(text: str | None) -> np.ndarray:
    """Sorted distinct places of the whole text's words, pairs and skip-pairs."""
    words = word_hashes(text.lower().split() if isinstance(text, str) else [])
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    skips = words[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + words[2:]
    mixed = np.concatenate([words, pairs, skips]) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((mixed >> np.uint64(64 - PLACE_BITS)).astype(np.int32))


class SparseLogistic:
    """Logistic regression learned by FTRL-proximal, one document at a time.

    Each feature of a document weighs one over the root of their number.  Only
    the weights that are not zero are kept, as sorted ``places`` and ``weights``.
    """

    def __init__(self, rate: float = 8.0, smooth: float = 1.0, l1: float = 1.0, l2: float = 0.1,
                 epochs: int = 5):
        self.rate, self.smooth, self.l1, self.l2, self.epochs = rate, smooth, l1, l2, epochs
        self.bias, self.table = 0.0, None
        self.places, self.weights = np.empty(0, np.int32), np.empty(0, np.float32)

    def fit(self, rows: list[np.ndarray], labels: np.ndarray) -> SparseLogistic:
        """Labels are 0 and 1.  With one class or no row the score is constant."""
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.bias = float(np.log(share / (1 - share)))
        if len(np.unique(labels)) < 2:
            return self
        z, n = np.zeros(1 << PLACE_BITS), np.zeros(1 << PLACE_BITS)

        def weights(at: np.ndarray | slice) -> np.ndarray:
            pull = np.maximum(np.abs(z[at]) - self.l1, 0) * -np.sign(z[at])
            return pull / ((self.smooth + np.sqrt(n[at])) / self.rate + self.l2)

        bias_n = 0.0
        order = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in order.permutation(len(rows)):
                at = rows[i]
                w, size = weights(at), 1 / max(1, len(at)) ** 0.5
                error = 1 / (1 + np.exp(-(self.bias + size * w.sum()))) - labels[i]
                slope = error * size
                root = np.sqrt(n[at])
                n[at] += slope ** 2
                z[at] += slope - (np.sqrt(n[at]) - root) / self.rate * w
                bias_n += error ** 2
                self.bias -= 0.1 * error / (1 + np.sqrt(bias_n))
        every = weights(slice(None))
        self.places = np.flatnonzero(every).astype(np.int32)
        self.weights = every[self.places].astype(np.float32)
        return self

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        if self.table is None:
            self.table = np.zeros(1 << PLACE_BITS, np.float32)
            self.table[self.places] = self.weights
        total = np.array([self.table[at].sum() / max(1, len(at)) ** 0.5 for at in rows], np.float64)
        return 1 / (1 + np.exp(-(self.bias + total)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS,
                 size: int = FIT_BYTES) -> SparseLogistic:
    """Fit on up to ``rows`` labelled documents whose features take up to
    ``size`` bytes: ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id``
    and ``toxic``.  Null labels are ignored."""
    some = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))

    @F.pandas_udf("binary")
    def places(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).tobytes() for t in texts], dtype=object)

    # Kept first and fetched part by part, so that the driver holds the sample once.
    sample = durable(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
                     .select("doc_id", "toxic", places("text").alias("places")))
    turn = F.xxhash64("doc_id")
    sizes = sorted(sample.select(turn, F.octet_length("places")).toLocalIterator())
    fits = np.searchsorted(np.cumsum([n for _, n in sizes]), size, "right")
    if fits < len(sizes):
        sample = sample.where(turn < sizes[fits][0])
    table = sorted(tuple(row) for row in sample.toLocalIterator())
    return SparseLogistic().fit([np.frombuffer(p, np.int32) for _, _, p in table],
                                np.array([toxic for _, toxic, _ in table], np.float64))


def score_toxicity(docs: DataFrame, model: SparseLogistic) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic.

    Null and empty texts get the score of a text without words.  An existing
    column ``score`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score([features(t) for t in texts]))

    return docs.withColumn("score", score("text"))

"""Document quality by gradient-boosted trees over document statistics.

Trees are fitted on histograms of binned features and kept as flat arrays, so
that a batch of documents walks down all of them with array operations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a model is fitted on, chosen by a hash of
#: their ids; their statistics take about 160 bytes each on the driver.
FIT_ROWS = 40_000

BYTE_GROUPS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789", "space": b" \t", "line": b"\n", "stop": b".,;:", "loud": b"!?",
    "symbol": b"#$%&*+<=>@^_`~", "bar": b"|\\/", "bracket": b"()[]{}", "quote": b"\"'-",
    "wide": bytes(range(128, 256)),
}
GROUP_OF_BYTE = np.array([[float(b in g) for g in BYTE_GROUPS.values()] for b in range(256)])
STATISTICS = [*BYTE_GROUPS, "log_bytes", "word_bytes", "distinct_words", "log_words", "line_bytes",
              "distinct_lines", "short_lines", "top_byte"]


def statistics(text: str | None) -> list[float]:
    """Numbers that describe the whole text; all zero for an empty one."""
    raw = text.encode("utf-8", "replace") if isinstance(text, str) else b""
    if not raw:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), raw.split(b"\n")
    return [*(counts @ GROUP_OF_BYTE / len(raw)),
            np.log1p(len(raw)), len(raw) / (len(words) + 1), len(set(words)) / (len(words) + 1),
            np.log1p(len(words)), len(raw) / len(lines), len(set(lines)) / len(lines),
            sum(len(x) < 20 for x in lines) / len(lines), counts.max() / len(raw)]


class BoostedTrees:
    """Binary classifier of ``rounds`` complete trees of equal ``depth``.

    Node ``i`` of a tree sends values above ``cuts[i]`` of feature
    ``features[i]`` to node ``2 i + 2`` and others to ``2 i + 1``; the lowest
    nodes index ``leaves``.
    """

    def __init__(self, rounds: int = 80, depth: int = 4, rate: float = 0.1, bins: int = 64,
                 least_weight: float = 5.0, shrink: float = 1.0):
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins
        self.least_weight, self.shrink = least_weight, shrink
        self.base, self.features, self.cuts, self.leaves = 0.0, [], [], []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Fit on rows ``x`` with labels 0 and 1.  With one class or no row
        the score is constant."""
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(share / (1 - share)))
        if len(np.unique(y)) < 2:
            return self
        edges = [np.unique(np.quantile(col, np.linspace(0, 1, self.bins + 1)[1:-1])) for col in x.T]
        binned = np.stack([np.searchsorted(e, col) for e, col in zip(edges, x.T)])
        score = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            score += self._grow(binned, edges, p - y, p * (1 - p))
        return self

    def _grow(self, binned: np.ndarray, edges: list[np.ndarray], slope: np.ndarray,
              weight: np.ndarray) -> np.ndarray:
        inner = 2 ** self.depth - 1
        features, cuts, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(slope.size, np.int64)
        for level in range(self.depth):
            first, width = 2 ** level - 1, 2 ** level
            place = (node - first) * self.bins
            best = np.zeros(width)
            chosen = np.full(width, self.bins)
            for f, column in enumerate(binned):
                g, h = (np.bincount(place + column, v, width * self.bins).reshape(width, -1).cumsum(axis=1)
                        for v in (slope, weight))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = (g ** 2 / (h + self.shrink) + rest_g ** 2 / (rest_h + self.shrink)
                        - g[:, -1:] ** 2 / (h[:, -1:] + self.shrink))
                gain[(h < self.least_weight) | (rest_h < self.least_weight)] = 0
                at = gain.argmax(axis=1)
                top = gain[np.arange(width), at]
                better = top > best + 1e-9
                best[better], chosen[better] = top[better], at[better]
                features[first:first + width][better] = f
            split = np.flatnonzero(chosen < self.bins)
            cuts[first + split] = [edges[features[first + i]][chosen[i]] for i in split]
            right = binned[features[node], np.arange(node.size)] > chosen[node - first]
            node = 2 * node + 1 + right
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, weight))
        values = -self.rate * g / (h + self.shrink)
        self.features.append(features)
        self.cuts.append(cuts)
        self.leaves.append(values)
        return values[leaf]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def document_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, an array of doubles, to every row of ``docs``."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return docs.withColumn("statistics", measure("text"))


def fit_quality(measured: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> BoostedTrees:
    """Fit on up to ``rows`` labelled documents (``doc_id``, ``quality``) of
    ``measured`` (``doc_id``, ``statistics``).  Null labels are ignored."""
    some = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    table = (measured.select("doc_id", "statistics").join(F.broadcast(some), "doc_id")
             .orderBy("doc_id", "quality").toPandas())
    x = np.array(table["statistics"].tolist(), np.float64).reshape(-1, len(STATISTICS))
    return BoostedTrees().fit(x, table["quality"].to_numpy(np.float64))


def score_quality(measured: DataFrame, model: BoostedTrees) -> DataFrame:
    """Replace ``statistics`` by ``score``, the probability of good quality.

    Every row gets a score; null and empty texts that of an empty document."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        x = np.array(rows.tolist(), np.float64).reshape(-1, len(STATISTICS))
        return pd.Series(shared.value.score(x))

    return measured.withColumn("score", score("statistics")).drop("statistics")

"""Language identification with character language models.

One interpolated Kneser-Ney model per language is estimated from n-gram counts
over all labelled texts.  The models of all languages share sorted arrays of
n-gram hashes, so one binary search gives the log-probabilities in every
language.  A text gets the language with the lowest cross-entropy per letter;
it is rejected when even that is far above what the language's own training
text shows.

Languages whose models are too large to stand in memory together are fitted
and scored in blocks; a language too large for a block is itself split, by the
two middle letters of its n-grams, which all the counts that one probability
needs have in common.
"""

from __future__ import annotations

import math
import os
import pickle
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.common import durable, text_slices

ORDER = 4
CODE_BITS = 12
PAD = "\ue000"  # stands before each text; private-use code point
PAD_CODE = 1
NO_LANGUAGE = "und"
SLICE_CHARS = 1 << 20
MERGE_AT = 1 << 22
#: Size of a block of models: its n-grams times its languages.  This many take
#: about 150 MB of arrays.
BLOCK_CELLS = 1 << 23
#: Text, in characters, that is scored at once where models come in several
#: blocks, so that each block is loaded once for much text.
GATHERED_CHARS = 1 << 25

_codes: np.ndarray | None = None


def letter_codes() -> np.ndarray:
    """A 12-bit code for each code point: 0 for what is not a letter, the
    lower-case code point below U+0800, a hash in the upper half above it."""
    global _codes
    if _codes is None:
        points = np.zeros(0x110000, dtype=np.uint32)
        for i in range(0x110000):
            c = chr(i)
            if c.isalpha():
                points[i] = ord(c.lower()[0])
        high = 2048 + ((points.astype(np.uint64) * np.uint64(2654435761)) >> np.uint64(7)) % 2048
        table = np.where(points < 2048, points, high).astype(np.uint16)
        table[ord(PAD)] = PAD_CODE
        _codes = table
    return _codes


def gram_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The packed n-gram ending at each character of each text, and the
    offset where each text begins (with the total length last).

    Runs of other characters than letters count as one separator, and the
    context before a text's start is padding.
    """
    lead = PAD * (ORDER - 1)
    joined = "".join(lead + (t.replace(PAD, " ") if PAD in t else t) for t in texts)
    codes = letter_codes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    codes = codes[keep].astype(np.int64)
    grams = codes.copy()
    for back in range(1, ORDER):
        grams[back:] |= codes[:-back] << (CODE_BITS * back)
    real = codes != PAD_CODE
    starts = np.flatnonzero(~real)[ORDER - 2::ORDER - 1] + 1
    before = np.concatenate(([0], np.cumsum(real)))
    return grams[real], np.append(before[starts], before[-1])


def part_of(grams: np.ndarray | Column, parts: int) -> np.ndarray | Column:
    """The part of a split language that scores each n-gram."""
    middle = grams % (1 << CODE_BITS * (ORDER - 1)) - grams % (1 << CODE_BITS)
    return middle % 65521 % parts


def discount_of(once: int, twice: int) -> float:
    return once / (once + 2 * twice) if once and twice else 0.5


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([k for k, _ in parts])
    counts = np.concatenate([c for _, c in parts])
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pending: dict[str, list] = {}
    size = 0

    def flush() -> Iterator[pd.DataFrame]:
        for lang, parts in pending.items():
            keys, counts = merge_counts(parts)
            yield pd.DataFrame({"lang": lang, "gram": keys, "n": counts})

    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            texts = list(texts)
            for a, b in text_slices(texts, SLICE_CHARS):
                grams, _ = gram_windows(texts[a:b])
                if len(grams):
                    pending.setdefault(lang, []).append(np.unique(grams, return_counts=True))
                    size += len(pending[lang][-1][0])
            if size > MERGE_AT:
                pending = {k: [merge_counts(v)] for k, v in pending.items()}
                size = sum(len(v[0][0]) for v in pending.values())
                if size > MERGE_AT // 2:
                    yield from flush()
                    pending, size = {}, 0
    yield from flush()


def count_grams(labelled: DataFrame) -> DataFrame:
    """Character n-gram counts per language over all of ``labelled``'s texts:
    ``lang``, ``gram`` (packed letter codes) and ``n``."""
    return (labelled.where("text is not null and lang is not null").select("text", "lang")
            .mapInPandas(_count_batches, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class SplitLanguage:
    """What all parts of a split language share: the discounts of the long
    n-grams, and the table of the ``short`` ones, two letters below the top."""

    def __init__(self, grams: DataFrame, lang: str):
        def discount(table: DataFrame) -> float:
            return discount_of(*table.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())

        def shorter(table: DataFrame, k: int) -> DataFrame:
            last = F.col("gram").bitwiseAND(F.lit((1 << CODE_BITS * k) - 1))
            return table.groupBy(last.alias("gram")).agg(F.count("*").alias("n"))

        self.lang, top = lang, grams.where(F.col("lang") == lang).select("gram", "n")
        below = shorter(top, ORDER - 1)
        self.discounts = {ORDER: discount(top), ORDER - 1: discount(below)}
        short = shorter(below, ORDER - 2).orderBy("gram").toPandas()
        self.short = short["gram"].to_numpy(np.int64), short["n"].to_numpy(np.float64)


class CharacterModels:
    """Interpolated Kneser-Ney models of several languages in shared sorted
    arrays.

    ``grams[k]`` holds the sorted k-grams seen in any language and ``logs[k]``
    their log2-probability in each language; ``contexts[k]`` and ``weights[k]``
    hold the log2 back-off weight of each k-letter context.  ``mean`` and
    ``spread`` describe the cross-entropy of a language's own training text,
    which has ``mass`` letters.

    ``alphabet`` is the number of letters in all languages, where these are not
    all.  Of a split language, the n-grams are those of ``part`` (its number,
    and how many there are), and ``whole`` has what the parts share.
    """

    def __init__(self, langs: np.ndarray, grams: np.ndarray, counts: np.ndarray, alphabet: int | None = None,
                 part: tuple[int, int] = (0, 1), whole: SplitLanguage | None = None):
        self.langs = [whole.lang] if whole else sorted(set(langs))
        self.part, self.discounts = part, whole.discounts if whole else {}
        width = len(self.langs)
        self.grams, self.logs = [np.empty(0, np.int64)] * (ORDER + 1), [np.empty((0, width))] * (ORDER + 1)
        self.contexts, self.weights = [np.empty(0, np.int64)] * ORDER, [np.empty((0, width))] * ORDER
        tables = []
        for lang in self.langs:
            own = langs == lang
            tables.append(merge_counts([(grams[own], counts[own].astype(np.float64))]))
        levels = {ORDER: tables}
        for k in range(ORDER - 1, 0, -1):  # below the top, count the distinct letters before a gram
            mask = np.int64((1 << (CODE_BITS * k)) - 1)
            levels[k] = [merge_counts([(g & mask, np.ones(len(g)))]) for g, _ in levels[k + 1]]
            if whole and k == ORDER - 2:
                levels[k] = [whole.short]
        if alphabet is None:
            alphabet = len(np.unique(np.concatenate([g for g, _ in levels[1]] or [np.empty(0)])))
        self.floor = np.full(width, -np.log2(max(2, alphabet) + 1))
        for k in range(1, ORDER + 1):
            self._fit_level(k, levels[k])
        self.mean, self.spread, self.mass = np.zeros(width), np.ones(width), np.zeros(width)
        for j, (g, c) in enumerate(tables):
            if len(g):
                self.mass[j] = c.sum()
                bits = -self.log_probabilities(g)[:, j]
                self.mean[j] = np.average(bits, weights=c)
                self.spread[j] = np.sqrt(np.average((bits - self.mean[j]) ** 2, weights=c))

    def _fit_level(self, k: int, tables: list[tuple[np.ndarray, np.ndarray]]) -> None:
        width = len(self.langs)
        contexts = np.unique(np.concatenate([g >> CODE_BITS for g, _ in tables] or [np.empty(0, np.int64)]))
        every = np.unique(np.concatenate([g for g, _ in tables] or [np.empty(0, np.int64)]))
        weights = np.zeros((len(contexts), width))
        seen = np.zeros((len(every), width))
        for j, (g, c) in enumerate(tables):
            if not len(g):
                continue
            discount = self.discounts.get(k) or discount_of(np.count_nonzero(c == 1), np.count_nonzero(c == 2))
            first = np.flatnonzero(np.concatenate(([True], g[1:] >> CODE_BITS != g[:-1] >> CODE_BITS)))
            total = np.add.reduceat(c, first)
            kinds = np.diff(np.append(first, len(g)))
            weights[np.searchsorted(contexts, g[first] >> CODE_BITS), j] = np.log2(discount * kinds / total)
            seen[np.searchsorted(every, g), j] = (c - discount) / np.repeat(total, kinds)
        self.contexts[k - 1], self.weights[k - 1] = contexts, weights.astype(np.float32)
        lower = np.exp2(self._back_off(every, k))
        self.grams[k], self.logs[k] = every, np.log2(seen + lower).astype(np.float32)

    def _back_off(self, grams: np.ndarray, k: int) -> np.ndarray:
        """Context weight times the probability after a shorter context."""
        out = (self.log_probabilities(grams & np.int64((1 << (CODE_BITS * (k - 1))) - 1), k - 1)
               if k > 1 else np.tile(self.floor, (len(grams), 1)))
        contexts = self.contexts[k - 1]
        if len(contexts):
            at = np.minimum(np.searchsorted(contexts, grams >> CODE_BITS), len(contexts) - 1)
            known = contexts[at] == grams >> CODE_BITS
            out[known] += self.weights[k - 1][at[known]]
        return out

    def log_probabilities(self, grams: np.ndarray, k: int = ORDER) -> np.ndarray:
        """log2 P(last letter | letters before it), a column per language."""
        known = self.grams[k]
        if not len(known):
            return self._back_off(grams, k)
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        out = self.logs[k].take(at, axis=0)
        missed = np.flatnonzero(known[at] != grams)
        if len(missed):
            out[missed] = self._back_off(grams[missed], k)
        return out

    def total(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Sum of the log-probabilities from each start to the next one, of
        the n-grams that these models score."""
        number, parts = self.part
        if parts == 1:
            return np.add.reduceat(self.log_probabilities(grams), starts, axis=0, dtype=np.float64)
        own = part_of(grams, parts) == number
        logs = np.zeros((len(grams), len(self.langs)), np.float32)
        logs[own] = self.log_probabilities(grams[own])
        return np.add.reduceat(logs, starts, axis=0, dtype=np.float64)


class LanguageModels:
    """The models of all languages, in blocks.

    A single block is kept here.  Several are files that Spark gives to each
    executor, and only one at a time is in memory.
    """

    def __init__(self, langs: list[str]):
        self.langs, self.only, self.files = langs, None, []
        self.moments: list[tuple[list[str], np.ndarray]] = []

    def add(self, block: CharacterModels, labelled: DataFrame, last: bool) -> None:
        self.moments.append((block.langs, np.array([block.mass, block.mean, block.spread])))
        if last and not self.files:
            self.only = block
            return
        self.files.append(f"languages-{uuid.uuid4().hex}")
        path = os.path.join(tempfile.mkdtemp(prefix="aislewise-"), self.files[-1])
        with open(path, "wb") as f:
            pickle.dump(block, f, protocol=5)
        labelled.sparkSession.sparkContext.addFile(path)

    def blocks(self) -> Iterator[CharacterModels]:
        if self.only:
            yield self.only
        for name in self.files:
            with open(SparkFiles.get(name), "rb") as f:
                yield pickle.load(f)

    def training_bits(self) -> tuple[np.ndarray, np.ndarray]:
        """Mean and spread of each language's bits per letter over its parts."""
        mean, spread = np.zeros(len(self.langs)), np.ones(len(self.langs))
        for j, lang in enumerate(self.langs):
            mass, means, spreads = np.array([m[:, langs.index(lang)] for langs, m in self.moments if lang in langs]).T
            if mass.any():
                mean[j] = np.average(means, weights=mass)
                spread[j] = np.sqrt(np.average(spreads ** 2 + (means - mean[j]) ** 2, weights=mass))
        return mean, spread

    def predict(self, texts: pd.Series, tolerance: float) -> pd.DataFrame:
        """Language, confidence, bits per letter and acceptance of each text."""
        texts = ["" if t is None or t is pd.NA or t != t else t for t in texts]
        sums, sizes = np.zeros((len(texts), max(1, len(self.langs)))), np.zeros(len(texts))
        letters = np.zeros(len(texts), bool)
        for block in self.blocks():
            columns = np.searchsorted(self.langs, block.langs)
            for a, b in text_slices(texts, SLICE_CHARS):
                grams, starts = gram_windows(texts[a:b])
                is_letter = np.concatenate(([0], np.cumsum(grams & ((1 << CODE_BITS) - 1) != 0)))
                letters[a:b] = np.diff(is_letter[starts]) > 0
                sizes[a:b] = np.diff(starts)
                if self.langs and len(grams):
                    full = np.flatnonzero(np.diff(starts))
                    sums[np.ix_(a + full, columns)] += block.total(grams, starts[full])
        bits = -sums / np.maximum(sizes, 1)[:, None]
        best = bits.argmin(axis=1)
        lowest = bits[np.arange(len(texts)), best]
        # Letters are not independent, so a long text counts as 64 at most.
        odds = np.exp2(-(bits - lowest[:, None]) * np.minimum(sizes, 64)[:, None]).sum(axis=1)
        known = letters & bool(self.langs)
        names = np.array([*self.langs, NO_LANGUAGE], dtype=object)
        out = pd.DataFrame({"lang_pred": names[np.where(known, best, len(self.langs))],
                            "score": np.where(known, 1 / odds, 0.0),
                            "bits_per_letter": np.where(known, lowest, np.nan)})
        limit = np.inf
        if self.langs:
            mean, spread = self.training_bits()
            limit = (mean[best] + tolerance * spread[best]
                     * (1 / np.sqrt(np.maximum(sizes, 1)) + 0.1))
        out["accepted"] = known & (lowest <= limit)
        return out


def gathered(batches: Iterator[pd.Series], chars: int) -> Iterator[list[pd.Series]]:
    """Consecutive batches of texts, together at least ``chars`` long."""
    some, size = [], 0
    for texts in batches:
        some.append(texts)
        size += sum(len(t) for t in texts if isinstance(t, str))
        if size >= chars:
            yield some
            some, size = [], 0
    if some:
        yield some


def consecutive(rows: pd.DataFrame, sizes: Iterable[int]) -> Iterator[pd.DataFrame]:
    """``rows`` in consecutive parts of the given sizes."""
    first = 0
    for size in sizes:
        yield rows.iloc[first:first + size]
        first += size


def plan_blocks(sizes: dict[str, int], cells: int) -> list[tuple[list[str], int]]:
    """Languages to fit together, and the parts to split them into, given how
    many n-grams each has.  Only a language alone in its block is split."""
    blocks: list[tuple[list[str], int]] = []
    some, total = [], 0
    for lang, size in sorted(sizes.items(), key=lambda x: (x[1], x[0])):
        if some and (total + size) * (len(some) + 1) > cells:
            blocks.append((some, 1))
            some, total = [], 0
        if size > cells:
            blocks.append(([lang], math.ceil(size / cells)))
        else:
            some, total = [*some, lang], total + size
    return blocks + [(some, 1)] if some or not blocks else blocks


def fit_models(labelled: DataFrame, cells: int = BLOCK_CELLS) -> LanguageModels:
    """Estimate the models from every row of ``labelled`` (``text``, ``lang``).

    Rows with a null text or language are ignored.  Every n-gram counts.  Only
    aggregated counts reach the driver, those of one block of ``cells`` at a
    time.
    """
    grams = durable(count_grams(labelled))
    sizes = {row["lang"]: row["count"] for row in grams.groupBy("lang").count().collect()}
    blocks = plan_blocks(sizes, cells)
    alphabet = None
    if len(blocks) > 1 or blocks[0][1] > 1:
        alphabet = grams.select(F.col("gram") % (1 << CODE_BITS)).distinct().count()
    models = LanguageModels(sorted(sizes))
    for i, (langs, parts) in enumerate(blocks):
        whole = SplitLanguage(grams, langs[0]) if parts > 1 else None
        for part in range(parts):
            own = grams.where(F.col("lang").isin(langs) & (part_of(F.col("gram"), parts) == part))
            table = own.toPandas()
            models.add(CharacterModels(table["lang"].to_numpy(object), table["gram"].to_numpy(np.int64),
                                       table["n"].to_numpy(np.int64), alphabet, (part, parts), whole),
                       labelled, last=(i, part) == (len(blocks) - 1, parts - 1))
    return models


def identify_language(docs: DataFrame, models: LanguageModels, tolerance: float = 6.0) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``bits_per_letter`` and ``accepted`` to
    every row of ``docs``, judged by the whole ``text`` alone.

    A text that is null or has no letter gets language ``und``, score 0 and is
    not accepted.  ``score`` is the language's share of the likelihood of 64
    letters.  A text is accepted unless its cross-entropy exceeds the
    language's training mean by ``tolerance`` standard errors, plus a tenth of
    that many letter-level deviations for the variety between texts.  Equal
    languages are settled by name.  Existing columns of these names are
    replaced; all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, bits_per_letter double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models = shared.value
        for texts in gathered(batches, GATHERED_CHARS if models.files else 0):
            yield from consecutive(models.predict(pd.concat(texts, ignore_index=True), tolerance), map(len, texts))

    names = ["lang_pred", "score", "bits_per_letter", "accepted"]
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    found = docs.select(*rest, predict("text").alias("_language"))
    return found.select(*rest, *[F.col(f"_language.{n}").alias(n) for n in names])

"""Byte-level BPE encoding and decoding with a public tokenizer's vocabulary.

Each word piece is encoded with a priority queue of merge ranks over a doubly
linked list of symbols.  Word pieces repeat, so each Python worker keeps the
encodings of recently used ones.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space before a visible character always begins a new word piece.
SPACED_WORD = re.compile(r" (?=\S)")
REMEMBERED = 200_000  # about 60 MB for words and pieces, in two generations


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is printable, else the next unused one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class ByteVocabulary:
    """Vocabulary, merge ranks and special tokens of a byte-level BPE model."""

    def __init__(self, definition: dict):
        model, split = definition["model"], definition.get("pre_tokenizer") or {}
        special = definition.get("added_tokens") or []
        if (model.get("type") != "BPE" or split.get("type") != "ByteLevel"
                or split.get("add_prefix_space") or not split.get("use_regex", True)
                or definition.get("normalizer") or model.get("dropout") or model.get("ignore_merges")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special)):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        letters = byte_letters()
        value = {c: b for b, c in enumerate(letters)}
        vocab = model["vocab"]
        self.first = [vocab[c] for c in letters]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in special}
        self.strings = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.strings[i] = bytes(value[c] for c in token)
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.marks = (re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))))
                      if self.special else None)
        self._remember()

    def _remember(self) -> None:
        self.merged = _Recent(lambda piece: array("i", self.merge(piece.encode())).tobytes())
        self.spaced = _Recent(self._spaced_word)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("merged", "spaced")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._remember()

    def merge(self, piece: bytes) -> list[int]:
        """Encode one word piece: always merge the adjacent pair of lowest
        rank, leftmost first."""
        symbols = [self.first[b] for b in piece]
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        ranks = self.merges
        queue = []
        for i in range(size - 1):
            found = ranks.get((symbols[i], symbols[i + 1]))
            if found:
                queue.append((found[0], i, found[1]))
        heapq.heapify(queue)
        while queue:
            _, i, merged = heapq.heappop(queue)
            j = after[i] if symbols[i] >= 0 else size
            if j >= size or ranks.get((symbols[i], symbols[j]), (0, -1))[1] != merged:
                continue  # stale: one of the two symbols has been merged since
            symbols[i], symbols[j] = merged, -1
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                found = ranks.get((merged, symbols[k]))
                if found:
                    heapq.heappush(queue, (found[0], i, found[1]))
            h = before[i]
            if h >= 0:
                found = ranks.get((symbols[h], merged))
                if found:
                    heapq.heappush(queue, (found[0], h, found[1]))
        return [s for s in symbols if s >= 0]

    def pieces(self, text: str) -> bytes:
        """Ids of a text without special tokens, four bytes each."""
        return b"".join(map(self.merged.__getitem__, WORD_PIECES.findall(text)))

    def _spaced_word(self, word: str) -> bytes | None:
        """A word with the space before it; None where it is empty or begins
        with white space, as its pieces then depend on the text around it."""
        if word.isalpha():  # one piece
            return self.merged[" " + word]
        if word[:-1].isalpha() and word[-1] in ".,":
            return self.merged[" " + word[:-1]] + self.merged[word[-1]]
        return None if not word or word[0].isspace() else self.pieces(" " + word)

    def _plain(self, text: str) -> list[bytes]:
        """Encodings of the spaced words of a text without special tokens."""
        head, *words = text.split(" ")
        found = list(map(self.spaced.__getitem__, words))
        if None in found or (not head and words):  # other white space beside a space
            head, *words = SPACED_WORD.split(text)
            found = list(map(self.spaced.__getitem__, words))
        return [self.pieces(head), *found]

    def encode(self, text: str) -> np.ndarray:
        if self.marks and self.marks.search(text):
            parts, at = [], 0
            for mark in self.marks.finditer(text):
                parts += self._plain(text[at:mark.start()])
                parts.append(array("i", [self.special[mark[0]]]).tobytes())
                at = mark.end()
            parts += self._plain(text[at:])
        else:
            parts = self._plain(text)
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


class _Recent(dict):
    """Results of a function for recently used keys: when ``REMEMBERED`` are
    held they become the older generation, from which used ones return."""

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key: str):
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[key] = value = self.older[key] if key in self.older else self.compute(key)
        return value


def load_vocabulary(path: str) -> ByteVocabulary:
    """Read a ``tokenizers`` JSON file of a byte-level BPE model."""
    with open(path, encoding="utf-8") as f:
        return ByteVocabulary(json.load(f))


def encode_texts(docs: DataFrame, vocabulary: ByteVocabulary, text: str = "text",
                 into: str = "token_ids") -> DataFrame:
    """Add the token ids of the whole ``text`` as an array column.

    A null text counts as empty and gives an empty array.  Special tokens
    written out in a text give their own id, and none is added.
    """
    shared = _broadcast(docs.sparkSession, vocabulary)

    def encode(texts: pd.Series) -> pd.Series:
        own = shared.value
        return pd.Series([own.encode(t if isinstance(t, str) else "") for t in texts], dtype=object)

    # Marked as not deterministic so that Spark encodes once for all uses.
    return docs.withColumn(into, F.pandas_udf(encode, "array<int>").asNondeterministic()(text))


def decode_tokens(encoded: DataFrame, vocabulary: ByteVocabulary, ids: str = "token_ids",
                  into: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for, special tokens included.

    Bytes that form no valid UTF-8 give the replacement character; a null
    array gives an empty text.
    """
    shared = _broadcast(encoded.sparkSession, vocabulary)

    def decode(arrays: pd.Series) -> pd.Series:
        own = shared.value
        return pd.Series(["" if a is None else own.decode(a) for a in arrays], dtype=object)

    return encoded.withColumn(into, F.pandas_udf(decode, "string")(ids))


def round_trip(docs: DataFrame, vocabulary: ByteVocabulary, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, as ``encode_texts`` and then
    ``decode_tokens`` do, in one pass through the Python workers."""
    shared = _broadcast(docs.sparkSession, vocabulary)

    def code(texts: pd.Series) -> pd.DataFrame:
        own = shared.value
        ids = [own.encode(t if isinstance(t, str) else "") for t in texts]
        return pd.DataFrame({"token_ids": ids, "decoded": [own.decode(i) for i in ids]})

    coded = F.pandas_udf(code, "token_ids array<int>, decoded string").asNondeterministic()
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("token_ids", "decoded")]
    return docs.select(*rest, coded(text).alias("_coded")).select(*rest, "_coded.token_ids", "_coded.decoded")


def _broadcast(spark: SparkSession, vocabulary: ByteVocabulary):
    return spark.sparkContext.broadcast(vocabulary)

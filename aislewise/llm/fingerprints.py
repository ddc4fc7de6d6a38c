"""Document fingerprints that can be added up, paragraph by paragraph.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, lane by lane, modulo a power of two.  The order
of paragraphs therefore plays no part, and a paragraph can be put in or taken
out without the rest of the text.  Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every lane is a sum modulo 2^32.  The first lanes sum hashes of whole
#: paragraphs and decide equality; one counts word pairs; of each of the others,
#: about half of all word pairs add one, which makes likeness measurable.
LANE = 1 << 32
PARAGRAPH_LANES = 6
PAIR_LANES = 64
#: Two pair lanes are summed in one long, which no text can overflow.
PACKED = 31
#: Words end at white space; where scripts have none, each character is one.
WORD_END = r"[ \t\r]+|(?=[⺀-퟿豈-﫿฀-໿])"


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _word_pairs(paragraph: Column) -> Column:
    """A hash of each word with the next one, the last word standing alone."""
    return _with(F.split(paragraph, WORD_END), lambda w: F.zip_with(
        w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.xxhash64(a, b)))


def _total(hashes: Column, lane) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + lane(h))


def _packed_lanes(number: int):
    both = F.lit((1 << PACKED) | 1)
    return lambda h: F.shiftrightunsigned(h, number).bitwiseAND(both)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, an array of lanes; a null text is empty.

    Paragraphs are the pieces between line ends, empty ones included."""
    def lanes(paragraphs: Column) -> Column:
        whole = [_total(paragraphs, _paragraph_lane(i)) for i in range(PARAGRAPH_LANES)]
        pairs = _with(F.flatten(F.transform(paragraphs, _word_pairs)), lambda h: F.concat(
            F.array(F.size(h).cast("long")),
            F.flatten(F.transform(F.array(*[_total(h, _packed_lanes(i)) for i in range(PAIR_LANES // 2)]),
                                  lambda t: F.array(t.bitwiseAND(F.lit((1 << PACKED) - 1)),
                                                    F.shiftrightunsigned(t, PACKED))))))
        return F.concat(F.transform(F.array(*whole), lambda t: t % LANE), pairs)

    return _with(F.split(F.coalesce(text, F.lit("")), "\n"), lanes)


def _paragraph_lane(seed: int):
    return lambda p: F.shiftrightunsigned(F.xxhash64(F.lit(seed), p), 32)


def with_paragraphs(whole: Column, added: Column) -> Column:
    """Fingerprint after the paragraphs fingerprinted in ``added`` are put in."""
    return F.zip_with(whole, added, lambda a, b: (a + b) % LANE)


def without_paragraphs(whole: Column, removed: Column) -> Column:
    """Fingerprint after the paragraphs fingerprinted in ``removed`` are taken out."""
    return F.zip_with(whole, removed, lambda a, b: F.pmod(a - b, F.lit(LANE)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word pairs that two fingerprinted texts have in
    common, from 0 to 1; equal fingerprints give 1.

    A lane's count less half of all pairs is a sum of random signs, so products
    of two texts' lanes add up to the pairs that both have.  The standard error
    is about 0.12, less for like texts."""
    def signs(f: Column) -> Column:
        return F.transform(F.slice(f, PARAGRAPH_LANES + 2, PAIR_LANES),
                           lambda c: (2 * c - f[PARAGRAPH_LANES]).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda t, p: t + p)

    shared = _with(F.struct(signs(a).alias("a"), signs(b).alias("b")), lambda s: F.try_divide(
        2 * dot(s["a"], s["b"]), dot(s["a"], s["a"]) + dot(s["b"], s["b"])))
    return F.when(a == b, F.lit(1.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(shared, F.lit(0.0)))))


def as_text(lanes: Column) -> Column:
    """A fingerprint as eight hexadecimal digits a lane."""
    return F.array_join(F.transform(lanes, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint`` to ``docs``, for each whole ``text``.

    Texts with the same paragraphs, in any order, have equal fingerprints.  A
    null text counts as empty, and an empty text is one empty paragraph.
    Repeated rows give repeated results.  An existing column ``fingerprint`` is
    replaced; all others pass through."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))

"""Credentials in documents: known shapes, and strings that look like none of
the text around them.

Besides three fixed patterns, a string after a word such as "key" or "auth" is
reported when zstandard, primed with the surrounding text and a dictionary of
ordinary identifiers, can hardly shorten it.
"""

from __future__ import annotations

import functools
import random
import re

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED, LEAST_ACCESS_KEY = 6, 20

SENSITIVE = re.compile(r"(?i:auth|bearer|credential|cookie|key|login|passphrase|passw|private|pwd|"
                       r"secret|session|signature|token)", re.ASCII)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=~-]{12,}")
REACH = 48
AROUND = 512
#: Ordinary names in code and settings, which compress any candidate made of them.
IDENTIFIERS = """
access account address admin api application argument array async await base64 boolean bucket buffer
build bytes cache callback certificate class client config connection const content context controller
cookie count create credentials current custom data database debug default delete description
development directory document domain email enabled encoding endpoint environment error event example
exception expires export false field file filter folder format function gateway generated github global
google group handler hash header host html http https identifier image import index input instance
integer interface internal item json key language length library license list local localhost location
login manager message metadata method model module name network null number object option output
package page parameter parent password path permission placeholder port prefix primary private process
production profile project property protocol provider public query random read record region remote
repository request required resource response result return role root sample schema secret security
select self server service session settings sha256 signature size source staging static status storage
string table target template test text timeout timestamp title token true type undefined update upload
url user username utf-8 value variable version view website window write your 0123456789 12345678
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ xxxxxxxxxxxxxxxx 1234567890
"""


def _letters(size: int) -> str:
    """Small letters as frequent as in ordinary names, in an order that
    repeats none of them."""
    letters = list(IDENTIFIERS.replace("\n", " "))
    random.Random(5).shuffle(letters)
    return "".join(c for c in letters if c.islower() or c == " ")[:size]


#: Stands before each text, so that the codes of characters are those of ordinary
#: text even where little else is around a candidate.
LEAD = IDENTIFIERS[:AROUND] + _letters(1000)


#: Words in capitals, and capitals that begin a word.  They are read as small
#: letters, so that constants and class names count as ordinary words.
CAPITALS = re.compile(r"(?<![A-Za-z])[A-Z]{3,}(?![A-Za-z])|(?<![A-Z])[A-Z](?=[a-z]{2,})")


@functools.cache
def _coder() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=9, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
        IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def novelty(candidate: str, around: str = "") -> float:
    """Compressed bytes that ``candidate`` adds to the text around it, as a
    share of what a random string of its length adds at least: a byte for each
    of the first 40 characters and, once their codes are known, 0.78 for more."""
    text, more = (CAPITALS.sub(lambda m: m[0].lower(), t) for t in (LEAD + around, candidate))
    before, after = (len(_coder().compress(t.encode("utf-8", "replace"))) for t in (text, text + more))
    return (after - before) / (min(len(candidate), 40) + 0.78 * max(0, len(candidate) - 40))


def secret_spans(text: str, least: float = 0.95) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of all secrets, in order; kinds count from 0.

    A string near a sensitive word has to be novel both by itself and within its
    surroundings.  Other strings there that are novel by themselves are left out:
    random ones would make the characters of any credential beside them look
    ordinary, while code that uses a name helps to recognise it."""
    alone = functools.cache(novelty)

    def known_text(around: str) -> str:
        return CANDIDATE.sub(lambda m: " " if alone(m[0]) >= least else m[0], around)

    spans = [(m.start(), m.end(), 0) for m in ASSIGNED.finditer(text)
             if m.end(1) - m.start(1) >= LEAST_ASSIGNED]
    spans += [(m.start(), m.end(), 1) for m in ACCESS_KEY.finditer(text)
              if m.end() - m.start() >= LEAST_ACCESS_KEY]
    spans += [(m.start(), m.end(), 2) for m in HEX_RUN.finditer(text)]
    spans.sort()
    novel, done, known, found = [], 0, 0, CANDIDATE.search(text)
    for word in SENSITIVE.finditer(text):
        if found and found.start() < word.end():
            found = CANDIDATE.search(text, max(done, word.end()))
        while found and found.start() <= word.end() + REACH:
            start, done = found.span()
            while known < len(spans) and spans[known][1] <= start:
                known += 1
            value = found[0]
            if known == len(spans) or spans[known][0] >= done:
                around = text[max(0, start - AROUND):start] + text[done:done + AROUND]
                if alone(value) >= least and novelty(value, known_text(around)) >= least:
                    novel.append((start, done, 3))
            found = CANDIDATE.search(text, done)
    return sorted(spans + novel, key=lambda s: (s[0], s[2]))


def find_secrets(docs: DataFrame, least: float = 0.95) -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of ``kind``, ``start`` and ``end``
    (code points, end exclusive) over each whole text, by start, then kind.

    ``assign`` is a value of six or more characters given to a password-like
    name, ``access`` an access key id, ``hex`` a run of 24 or more hexadecimal
    digits, and ``novel`` another string near a sensitive word whose ``novelty``
    is at least ``least``.  Random strings of small letters and digits alone are the
    hardest to tell from names, and some stay unreported.  Null and empty texts have
    none.  An existing column ``secrets`` is replaced.
    """

    @F.pandas_udf("kind array<string>, start array<int>, end array<int>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [secret_spans(t, least) if isinstance(t, str) else [] for t in texts]
        return pd.DataFrame({"kind": [[KINDS[k] for _, _, k in spans] for spans in found],
                             "start": [[a for a, _, _ in spans] for spans in found],
                             "end": [[b for _, b, _ in spans] for spans in found]})

    found = docs.withColumn("secrets", scan("text"))
    return found.withColumn("secrets", F.arrays_zip("secrets.kind", "secrets.start", "secrets.end"))


def span_list(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

"""Parsing helpers for untrusted text: delimited fields, times and amounts.

ANSI mode makes bad casts throw, so every conversion here uses the ``try_``
forms and yields null for unreadable input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.schemas import MONEY

WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_SHAPE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"

# Labels of the allergy verdict, exactly as stored by the project (spelling kept).
ALLERGY_DETECTED = "allergy detected"
NO_ALLERGY_DETECTED = "no allergy detected uptil now"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a timestamp; any other text, or an
    impossible date or time such as 31 June or hour 25, gives null."""
    return F.try_to_timestamp(_col(text), F.lit(WIRE_TIME_FORMAT))


def lenient_timestamp(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read leniently, as a lenient calendar does.

    A field beyond its range rolls over into the next larger unit, so minute
    60 is the next hour and ``2016-11-22 23:60:20`` is ``2016-11-23 00:00:20``.
    Text that does not have the shape in digits gives null.
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _TIME_SHAPE, i).cast("long")

    shaped = t.rlike(_TIME_SHAPE)
    months = part(1) * 12 + part(2) - 1
    first_of_month = F.make_date(F.floor(months / 12).cast("int"),
                                 (F.pmod(months, F.lit(12)) + 1).cast("int"), F.lit(1))
    seconds = (F.unix_date(first_of_month).cast("long") * 86400
               + (part(3) - 1) * 86400 + part(4) * 3600 + part(5) * 60 + part(6))
    return F.when(shaped, F.timestamp_seconds(seconds))


def field(parts: Column, i: int) -> Column:
    """The i-th (1-based) element of a split array, null when absent."""
    return F.get(parts, i - 1)


def split_fields(text: Column | str, sep: str = ",") -> Column:
    """Split at every separator with no quoting, keeping empty fields."""
    return F.split(_col(text), sep, -1)


def allergy_label(count: Column | str) -> Column:
    """Verdict text: detected above one indicator line, otherwise not yet."""
    return F.when(_col(count) > 1, F.lit(ALLERGY_DETECTED)).otherwise(F.lit(NO_ALLERGY_DETECTED))

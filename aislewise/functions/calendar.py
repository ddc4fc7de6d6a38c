"""Calendar fields of event times, as column expressions.

All fields are taken in the session time zone, which jobs pin to UTC.  The
``legacy_*`` variants reproduce values found in older stored tables: months
counted from 0, years counted from 1900 and a quarter table in which April and
July fall through to quarter 4.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day(ts: Column | str) -> Column:
    """Day of month, 1-31."""
    return F.dayofmonth(_col(ts))


def month(ts: Column | str) -> Column:
    """Calendar month, 1-12."""
    return F.month(_col(ts))


def year(ts: Column | str) -> Column:
    """Calendar year."""
    return F.year(_col(ts))


def quarter(ts: Column | str) -> Column:
    """Quarter 1-4; January to March is 1."""
    return F.quarter(_col(ts))


def week_of_month(ts: Column | str) -> Column:
    """Week of month, 1-6, with weeks starting on Sunday.

    Week 1 is the week holding the 1st, so the value is
    ``floor((day + w - 2) / 7) + 1`` where ``w`` is the weekday of the 1st
    (Sunday = 1).
    """
    t = _col(ts)
    first_weekday = F.dayofweek(F.trunc(F.to_date(t), "month"))
    return (F.floor((F.dayofmonth(t) + first_weekday - 2) / 7) + 1).cast("int")


def plus_24h(ts: Column | str) -> Column:
    """The instant exactly 24 hours later (not one calendar day)."""
    return _col(ts) + F.expr("INTERVAL 24 HOURS")


def delta_ms(t1: Column | str, t2: Column | str) -> Column:
    """Signed ``t1 - t2`` in milliseconds."""
    return F.unix_millis(_col(t1)) - F.unix_millis(_col(t2))


def time_bucket(ts: Column | str, width: str = "30 seconds") -> Column:
    """Start of the epoch-aligned tumbling interval holding ``ts``."""
    return F.window(_col(ts), width).start


def legacy_month(ts: Column | str) -> Column:
    """Month counted from 0 (January is 0)."""
    return F.month(_col(ts)) - 1


def legacy_year(ts: Column | str) -> Column:
    """Years since 1900."""
    return F.year(_col(ts)) - 1900


# Quarter of each month, January to December, in the legacy tables: April and
# July fall through to quarter 4.
LEGACY_QUARTER_BY_MONTH = [1, 1, 1, 4, 2, 2, 4, 3, 3, 4, 4, 4]


def legacy_quarter(ts: Column | str) -> Column:
    """Quarter as the legacy tables store it."""
    quarters = F.array(*[F.lit(q) for q in LEGACY_QUARTER_BY_MONTH])
    return F.element_at(quarters, F.month(_col(ts)))


def period_columns(start: Column | str, grain: Column | str) -> list[Column]:
    """``year, month, day`` of a period start; month is null for years and
    day is null unless the grain is a day."""
    s, g = _col(start), _col(grain)
    return [
        F.year(s).alias("year"),
        F.when(g != "year", F.month(s)).cast("int").alias("month"),
        F.when(g == "day", F.dayofmonth(s)).cast("int").alias("day"),
    ]

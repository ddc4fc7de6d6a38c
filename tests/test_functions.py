"""Golden cases of the column functions."""

import datetime as dt

from pyspark.sql import functions as F

from aislewise.functions import calendar as cal
from aislewise.functions.parse import lenient_timestamp, strict_timestamp
from aislewise.functions.text import tokenize


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v"))).first()[0]


def test_lenient_clock_rolls_over(spark):
    assert one(spark, lenient_timestamp, "2016-11-22 23:60:20") == dt.datetime(2016, 11, 23, 0, 0, 20)
    assert one(spark, lenient_timestamp, "2016-11-22 23:58:20") == dt.datetime(2016, 11, 22, 23, 58, 20)
    assert one(spark, lenient_timestamp, "2016-13-01 00:00:00") == dt.datetime(2017, 1, 1)
    assert one(spark, lenient_timestamp, "2023-06-31 10:00:00") == dt.datetime(2023, 7, 1, 10)
    assert one(spark, lenient_timestamp, "2024-03-01 25:00:00") == dt.datetime(2024, 3, 2, 1)
    assert one(spark, lenient_timestamp, "n/a") is None
    assert one(spark, lenient_timestamp, "2016-11-22 23:60") is None
    assert one(spark, lenient_timestamp, None) is None


def test_strict_clock_rejects_impossible_times(spark):
    assert one(spark, strict_timestamp, "2023-01-05 10:00:00") == dt.datetime(2023, 1, 5, 10)
    assert one(spark, strict_timestamp, "2023-06-31 10:00:00") is None
    assert one(spark, strict_timestamp, "2023-01-05 25:00:00") is None
    assert one(spark, strict_timestamp, "2023-1-05 10:00:00") is None


def test_calendar_fields_of_a_known_day(spark):
    ts = dt.datetime(2016, 11, 11, 12, 0, 0)
    row = spark.createDataFrame([(ts,)], "ts timestamp").select(
        cal.day("ts"), cal.month("ts"), cal.year("ts"), cal.quarter("ts"), cal.week_of_month("ts"),
        cal.legacy_month("ts"), cal.legacy_year("ts"), cal.legacy_quarter("ts"),
        cal.plus_24h("ts")).first()
    assert tuple(row) == (11, 11, 2016, 4, 2, 10, 116, 4, dt.datetime(2016, 11, 12, 12, 0, 0))


def test_legacy_quarters_by_month(spark):
    rows = spark.createDataFrame([(dt.datetime(2016, m, 1),) for m in range(1, 13)], "ts timestamp")
    got = [r[0] for r in rows.select(cal.legacy_quarter("ts")).collect()]
    assert got == [1, 1, 1, 4, 2, 2, 4, 3, 3, 4, 4, 4]


def test_week_of_month_matches_a_sunday_calendar(spark):
    days = [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(731)]
    df = spark.createDataFrame([(dt.datetime(d.year, d.month, d.day),) for d in days], "ts timestamp")
    got = [r[0] for r in df.select(cal.week_of_month("ts")).collect()]
    for d, w in zip(days, got):
        first_weekday = (d.replace(day=1).isoweekday() % 7) + 1  # Sunday = 1
        assert w == (d.day + first_weekday - 2) // 7 + 1


def test_dwell_and_buckets(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 11, 22, 23, 55, 20), dt.datetime(2016, 11, 22, 23, 58, 20))],
                               "a timestamp, b timestamp")
    assert df.select(cal.delta_ms("b", "a")).first()[0] == 180_000
    secs = [0, 10, 15, 30, 40]
    t = spark.createDataFrame([(dt.datetime(2024, 1, 1, 8, 0, s),) for s in secs], "ts timestamp")
    got = [r[0].second for r in t.select(cal.time_bucket("ts")).collect()]
    assert got == [0, 0, 0, 30, 30]


def test_tokenize_keeps_inner_empty_tokens(spark):
    texts = ["a  b ", "   ", "", "x\n\ny", "Tab\tstays, Case"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string")
    got = sorted(r.word for r in tokenize(df).collect())
    assert got == sorted(["a", "", "b", "", "x", "", "y", "Tab\tstays,", "Case"])

"""Movement, baskets, follow-up, forecasts, recommendations and the rebuilt
history on cases made up for the tests."""

import datetime as dt
import math
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aislewise.operators import allergy, baskets, forecast, movement, quality, recommend, shoppers
from aislewise.operators.history import StoreHistory
from aislewise.operators.profiles import LogErasure
from aislewise.session import checkpoint_root
from aislewise.sinks.outbox import read_alerts, send_new_alerts

PING = "store_id string, user_id string, rack_id string, ts timestamp"


def at(text):
    return dt.datetime.strptime(f"2024-03-{text}", "%Y-%m-%d %H:%M:%S")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_peak_counts_both_ends_and_both_days(spark):
    pings = spark.createDataFrame([
        ("a", "u1", "r", at("01 10:00:00")), ("a", "u1", "r", at("01 10:20:00")), ("a", "u1", "r", at("01 10:20:00")),
        ("a", "u2", "r", at("01 10:20:00")), ("a", "u2", "r", at("01 10:30:00")), ("a", None, "r", at("01 10:20:00")),
        # Three shoppers stay over midnight, one of them for two nights; another comes at midnight.
        ("b", "u1", "r", at("01 23:50:00")), ("b", "u1", "r", at("02 00:10:00")),
        ("b", "u2", "r", at("01 23:55:00")), ("b", "u2", "r", at("02 00:00:00")), ("b", "u3", "r", at("02 00:00:00")),
        *[("b", "u4", "r", at("01 23:40:00") + dt.timedelta(minutes=29 * i)) for i in range(60)],
        # A gap of exactly half an hour ends a visit.
        ("c", "u1", "r", at("05 08:00:00")), ("c", "u1", "r", at("05 08:30:00")), ("c", "u2", "r", at("05 08:15:00")),
    ], PING)
    assert rows(movement.peak_occupancy(pings)) == [
        ("a", dt.date(2024, 3, 1), 2, at("01 10:20:00")),
        ("b", dt.date(2024, 3, 1), 3, at("01 23:55:00")), ("b", dt.date(2024, 3, 2), 4, at("02 00:00:00")),
        ("b", dt.date(2024, 3, 3), 1, at("03 00:00:00")), ("c", dt.date(2024, 3, 5), 1, at("05 08:00:00"))]


def test_moves_over_midnight_and_ties(spark):
    racks = spark.createDataFrame([("r1",), ("r2",), ("r3",)], "rack_id string")
    pings = spark.createDataFrame([
        ("a", "u1", "r1", at("01 23:45:00")), ("a", "u1", "r2", at("02 00:05:00")), ("a", "u1", "r9", at("02 00:06:00")),
        ("a", "u1", "r3", at("02 00:35:00")),  # exactly half an hour after r2: no move
        ("a", "u2", "r2", at("01 09:00:00")), ("a", "u2", "r1", at("01 09:00:00")), ("a", "u2", "r1", at("01 09:00:00")),
        ("a", "u2", "r2", at("01 09:10:00")), ("a", None, "r3", at("01 09:11:00")),
        ("a", "u3", "r1", at("01 23:30:00")), ("a", "u3", "r2", at("02 00:00:00"))], PING)
    assert rows(movement.rack_moves(pings, racks)) == [("a", "r1", "r2", 2, 2)]


def test_lines_look_back_to_the_last_ping_of_the_day(spark):
    dim = spark.createDataFrame([("r1", "a", 1, "Tea"), ("r2", "a", 2, "Jam")],
                                "rack_id string, store_id string, category_id long, category_name string")
    pings = spark.createDataFrame([
        ("a", "u1", "r1", at("01 09:00:00")), ("a", "u1", "r1", at("01 09:30:00")), ("a", "u1", "r1", at("01 11:00:00")),
        ("a", "u1", "r2", at("01 09:59:00")), ("b", "u1", "r1", at("01 09:59:00")), (None, "u1", "r1", at("01 09:59:00")),
        ("a", "u2", "r1", at("01 23:59:59")), ("a", None, "r1", at("01 09:59:00"))], PING)
    lines = spark.createDataFrame([
        ("a", "u1", at("01 10:00:00"), "1", "Tea"), ("a", "u1", at("01 11:00:00"), "1", "Tea"),
        ("a", "u2", at("02 00:01:00"), "1", "Tea"), ("a", None, at("01 10:00:00"), "1", "Tea"),
        ("a", "u2", at("01 12:00:00"), "2", "Jam")],
        "store_id string, user_id string, ts timestamp, category_id string, category_name string")
    assert rows(movement.rack_to_till_time(lines, pings, dim)) == [("a", "1", "Tea", 4, 2, 900.0), ("a", "2", "Jam", 1, 0, None)]


def test_affinity_counts_an_order_once(spark):
    lines = spark.createDataFrame([("a", order, name) for order, names in {
        "1": ["Tea", "Jam", "Tea"], "2": ["Jam", "Tea", "Rice"], "3": ["Jam"], "4": ["Rice"]}.items() for name in names]
        + [("b", "1", "Rice")], "store_id string, order_id string, category_name string")
    assert rows(baskets.category_affinity(lines)) == [
        ("a", "Jam", "Rice", 1, 3, 2, 4 / 6), ("a", "Jam", "Tea", 2, 3, 2, 8 / 6), ("a", "Rice", "Tea", 1, 2, 2, 1.0)]


def test_retention_of_a_cohort(spark):
    days = {"u1": ["2023-12-31", "2024-01-01", "2024-01-05"], "u2": ["2023-12-01"], "u3": ["2024-01-01"], None: ["2024-01-01"]}
    pings = spark.createDataFrame([("a", u, "r", dt.datetime.fromisoformat(d)) for u, ds in days.items() for d in ds], PING)
    assert rows(shoppers.visitor_retention(pings)) == [
        ("a", dt.date(2023, 12, 1), 0, 2, 100.0), ("a", dt.date(2023, 12, 1), 1, 1, 50.0),
        ("a", dt.date(2024, 1, 1), 0, 1, 100.0)]


def test_warnings_are_sent_once(spark, scratch_dir):
    lines = spark.createDataFrame([
        ("u1", at("01 10:00:00"), "inhaler"), ("u1", at("01 10:00:00"), "inhaler"), ("u1", at("01 10:00:00"), "nuts"),
        ("u1", at("02 10:00:00"), "nuts"), ("u1", at("03 10:00:00"), "nuts"), ("u1", at("03 11:00:00"), "milk"),
        ("u2", at("01 10:00:00"), "inhaler"), ("u2", at("02 10:00:00"), "nuts"),
        ("u3", at("01 10:00:00"), "inhaler"), ("u3", at("04 10:00:00"), "inhaler"), (None, at("01 10:00:00"), "inhaler")],
        "user_id string, ts timestamp, product_id string")
    listed = spark.createDataFrame([("nuts",), ("nuts",), ("milk",), (None,)], "product_id string")
    detected = allergy.allergy_detected(lines.where("product_id = 'inhaler'"))
    later = allergy.later_allergen_lines(lines, detected, listed)
    assert rows(allergy.allergy_follow_up(later, detected)) == [
        ("u1", at("01 10:00:00"), 3, 2, at("03 11:00:00")), ("u3", at("04 10:00:00"), 0, 0, None)]
    outbox = os.path.join(scratch_dir, "outbox")
    for _ in range(2):
        send_new_alerts(later, outbox)
    assert rows(read_alerts(spark, outbox).select("user_id", "product_id")) == [("u1", "milk"), ("u1", "nuts")]
    os.makedirs(os.path.join(outbox, "batch_id=2"))  # a run that broke off
    send_new_alerts(spark.createDataFrame([("u3", "nuts"), ("u1", "nuts")], "user_id string, product_id string"), outbox)
    assert read_alerts(spark, outbox).count() == 3


def test_rebuilt_history_of_odd_lines(spark, scratch_dir):
    # Made up for the test: lines without text, cut off or of an unknown type, and numbers used twice.
    ping = ('{"eventType":"LocationEvent","event":{"userId":"u","orgId":"o","storeId":"s","rackId":"r",'
            '"createdStamp":"2024-03-01 10:00:00"}}')
    sale = ('{"eventType":"CheckOutEvent","event":{"userId":"u","orgId":"o","storeId":"s","orderItems":%s,'
            '"createdStamp":"2024-03-01 11:00:00"}}')
    lines = [(4, ping), (2, ping), (2, ping), (3, sale % "[]"), (5, sale % '[{"unitPrice":1.5,"quantity":2},null,{}]'),
             (6, sale % "null"), (7, None), (7, None), (8, ""), (9, ping[:50]), (9, ping[:50]), (10, '{"eventType":"x"}')]
    feed = spark.createDataFrame(lines, "seq long, value string")
    history = StoreHistory(spark, os.path.join(scratch_dir, "history"))
    assert rows(history.rebuild(feed)) == [("s", dt.date(2024, 3, 1), 1, 1, 2, Decimal("3.00"), 2)]
    assert [r.seq for r in history.read("pings").collect()] == [2]
    assert sorted(r.seq for r in history.read("order_lines").collect()) == [5, 5, 5]
    bad = sorted((r.seq, r.value or "", r.reason) for r in history.read("quarantine").collect())
    assert bad == [(6, sale % "null", "invalid"), (7, "", "malformed"), (7, "", "malformed"), (8, "", "malformed"),
                   (9, ping[:50], "malformed"), (9, ping[:50], "malformed"), (10, '{"eventType":"x"}', "unknown_type")]
    assert history.rebuild(feed.limit(0)).count() == history.read("quarantine").count() == 0


def test_forecast_learns_level_and_weekday(spark):
    pick, first = random.Random(1), dt.date(2024, 1, 1)
    # Store "a" trebles halfway and is busy on Sundays; "b" is steady; "c" opens late.
    means = {"a": lambda d: (30 if d < 150 else 90) * (2 if (first + dt.timedelta(d)).weekday() == 6 else 1),
             "b": lambda d: 20, "c": lambda d: 0 if d < 290 else 10}
    data = [(s, first + dt.timedelta(d), max(0, round(pick.gauss(f(d), math.sqrt(f(d)))))) for s, f in means.items() for d in range(300)]
    daily = spark.createDataFrame(data, "store_id string, date date, actual long")
    made = forecast.footfall_forecast(daily).toPandas()
    assert made.groupby("kind").size().to_dict() == {"test": 84, "future": 84}
    assert made["forecast"].min() >= 0 and made[made["kind"] == "future"]["actual"].isna().all()
    a = made[(made["store_id"] == "a") & (made["kind"] == "test")]
    assert ((a["forecast"] - a["actual"]) ** 2).mean() ** 0.5 < 25
    # What happens in the test weeks plays no part in their forecast.
    changed = daily.withColumn("actual", F.when(F.col("date") > F.lit(first + dt.timedelta(271)), 0).otherwise(F.col("actual")))
    other = forecast.footfall_forecast(changed).where("kind = 'test'").orderBy("store_id", "date").toPandas()
    want = made[made["kind"] == "test"].sort_values(["store_id", "date"])
    assert other["forecast"].tolist() == pytest.approx(want["forecast"].tolist())
    assert forecast.footfall_forecast(daily.limit(0)).count() == 0


def test_stored_footfall_is_forecast_about_as_well_as_by_its_mean(spark):
    from aislewise.plans.approx_jobs import footfall_forecast

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    made = footfall_forecast(spark, data_dir).toPandas()
    daily = forecast.daily_footfall(spark.read.parquet(f"{data_dir}/ping_log.parquet")).toPandas()
    test = made[made["kind"] == "test"]
    mean = daily[daily["date"] < test["date"].min()].groupby("store_id")["actual"].mean()
    error = ((test["forecast"] - test["actual"]) ** 2).mean() ** 0.5
    assert error <= 1.1 * ((test["store_id"].map(mean) - test["actual"]) ** 2).mean() ** 0.5


def test_recommendations_find_hidden_purchases(spark):
    checkpoint_root(spark)
    pick = random.Random(2)
    # Three tastes of 20 products each; one purchase of every shopper is hidden.
    baskets_of = {f"u{i}": pick.sample(range(i % 3 * 20, i % 3 * 20 + 20), 10) for i in range(150)}
    baskets_of["much"] = list(range(55))
    kept = [(u, f"p{p}", "o", 1) for u, ps in baskets_of.items() for p in ps[1:]] + [(None, "p1", "o", 1), ("u1", None, "o", 1)]
    bought = recommend.purchases(spark.createDataFrame(kept, "user_id string, product_id string, order_id string, n int"))
    made = recommend.product_recommendations(bought).toPandas()
    own = {(u, p) for u, p, _, _ in kept}
    assert not own & set(zip(made["user_id"], made["product_id"]))
    counts = made.groupby("user_id").size()
    assert counts["much"] == 6 and (counts.drop("much") == 10).all() and len(counts) == 151
    hidden = {(u, f"p{ps[0]}") for u, ps in baskets_of.items()}
    assert len(hidden & set(zip(made["user_id"], made["product_id"]))) > 0.7 * len(hidden)
    assert recommend.product_recommendations(bought.limit(0)).count() == 0


def test_erasure_keeps_everyone_else_and_repeats_nothing(spark, scratch_dir):
    checkpoint_root(spark)
    old, edge, new = dt.datetime(2023, 1, 1), dt.datetime(2023, 3, 1), dt.datetime(2023, 3, 11)
    pings = spark.createDataFrame([("gone", "a", old), ("gone", "b", old), ("gone", "a", old), ("edge", "a", edge), ("edge", "a", old),
                                   ("buys", "a", old), (None, "a", old), ("Gone", "a", new)], "user_id string, store_id string, ts timestamp")
    checkouts = spark.createDataFrame([("gone", "c", old), ("buys", "a", new)], "user_id string, store_id string, ts timestamp")
    erasure = LogErasure(spark, os.path.join(scratch_dir, "logs"))
    assert rows(erasure.erase(pings, checkouts, 10)) == [("a", 7, 2, 1, 0, 1), ("b", 1, 1, 0, 0, 1), ("c", 0, 0, 1, 1, 1)]
    left = {name: log.read() for name, log in erasure.logs.items()}
    assert left["pings"].count() == 5 and left["checkouts"].count() == 1
    again = erasure.erase(left["pings"], left["checkouts"], 10)
    assert rows(again) == [("a", 5, 0, 1, 0, 0)]


def test_outages_run_over_open_days_only(spark):
    first = dt.datetime(2024, 1, 1)
    # The store is open every second day; "r1" is heard on the first and ninth open day, "r2" never.
    pings = spark.createDataFrame([("a", "u", "r0", first + dt.timedelta(days=2 * d)) for d in range(17)]
                                  + [("a", None, "r1", first), ("a", "u", "r1", first + dt.timedelta(days=16)), ("b", "u", "r2", first)], PING)
    racks = spark.createDataFrame([("r0", "a"), ("r1", "a"), ("r2", "a"), ("r3", "c")], "rack_id string, store_id string")

    def day(n):
        return (first + dt.timedelta(days=2 * (n - 1))).date()

    assert rows(quality.beacon_outages(pings, racks)) == [
        ("r1", "a", day(2), day(8), 7, 7, False), ("r1", "a", day(10), day(17), 8, 8, True),
        ("r2", "a", day(1), day(17), 17, 19, True)]

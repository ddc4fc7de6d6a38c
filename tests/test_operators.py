"""Golden cases of the operators, and the estimates checked against exact
answers computed independently."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aislewise.operators import allergy, approx, dashboard, enrich, footfall, shoppers, tables
from aislewise.plans import approx_jobs
from oracle import duck

T0 = dt.datetime(2016, 11, 11, 10, 0, 0)


def test_subtract_keeps_surviving_duplicates(spark):
    # Shelves to restock on two mornings, less those found full.
    left = spark.createDataFrame([(7, "oats"), (7, "rice"), (7, "oats"), (7, None), (8, "rice")],
                                 "batch long, value string")
    right = spark.createDataFrame([(7, "rice"), (7, None), (8, "oats")], "batch long, value string")
    got = sorted(tuple(r) for r in tables.subtract_values(left, right, batch_col="batch").collect())
    assert got == [(7, "oats"), (7, "oats"), (8, "rice")]


def test_allergy_verdict_counts_lines_not_units(spark):
    lines = spark.createDataFrame(
        [("u1", "o1", "p1", 5), ("u2", "o2", "p1", 1), ("u2", "o2", "p2", 1), (None, "o3", "p1", 1)],
        "user_id string, order_id string, product_id string, quantity int")
    verdict = {r.user_id: (r.purchased_count, r.allergy)
               for r in allergy.allergy_verdict(allergy.allergy_order_counts(lines)).collect()}
    assert verdict == {"u1": (1, "no allergy detected uptil now"), "u2": (2, "allergy detected")}
    flagged = sorted(tuple(r) for r in allergy.user_allergens(lines, allergy.allergy_verdict(
        allergy.allergy_order_counts(lines))).collect())
    assert flagged == [("u2", "p1"), ("u2", "p2")]


def test_one_order_two_lines_sale_count_and_revenue(spark):
    lines = spark.createDataFrame(
        [("o", "s", "ord1", T0, "p1", "12", 4, Decimal("17.30"), Decimal("0"), "Dairy"),
         ("o", "s", "ord1", T0, "p2", "12", 2, Decimal("9.95"), None, "Dairy")],
        "org_id string, store_id string, order_id string, ts timestamp, product_id string, "
        "category_id string, quantity int, unit_price decimal(18,2), discount decimal(18,2), "
        "category_name string")
    count = footfall.category_sale_count_daily(lines).first()
    revenue = footfall.category_revenue_daily(lines).first()
    assert (count.sale_count, revenue.revenue) == (2, Decimal("89.10"))


def test_rack_with_two_categories_counts_a_ping_twice(spark):
    racks = spark.createDataFrame([("r1", "s1"), ("r2", "s1")], "rack_id string, store_id string")
    cats = spark.createDataFrame([(1, "A", "r1"), (2, "B", "r1"), (3, "C", "r9")],
                                 "category_id long, category_name string, rack_id string")
    dim = enrich.rack_category_dim(racks, cats)
    assert sorted(r.category_id for r in dim.collect()) == [1, 2]
    pings = spark.createDataFrame([("u1", "o", "s1", "r1", T0), ("u1", "o", "s1", "r2", T0),
                                   (None, "o", "s1", None, T0)],
                                  "user_id string, org_id string, store_id string, rack_id string, ts timestamp")
    daily = footfall.category_footfall_daily(enrich.ping_categories(pings, dim))
    assert sorted((r.category_name, r.footfall) for r in daily.collect()) == [("A", 1), ("B", 1)]


def test_non_buyer_pings_match_null_users(spark):
    pings = spark.createDataFrame([("u1", "s1", T0), ("u1", "s1", T0), (None, "s1", T0), ("u2", "s1", T0)],
                                  "user_id string, store_id string, ts timestamp")
    checkouts = spark.createDataFrame([(None, "s1", T0), ("u2", "s1", T0 + dt.timedelta(hours=3))],
                                      "user_id string, store_id string, ts timestamp")
    got = sorted(r.user_id for r in tables.non_buyer_pings(pings, checkouts).collect())
    assert got == ["u1", "u1"]


def test_period_grains_sum_to_the_same_total(spark, small_dir):
    pings = spark.read.parquet(os.path.join(small_dir, "ping_log.parquet"))
    totals = (footfall.store_footfall_by_period(pings).groupBy("org_id", "store_id", "grain")
              .agg(F.sum("footfall").alias("t")).groupBy("org_id", "store_id")
              .agg(F.countDistinct("t").alias("k"), F.count("*").alias("g")))
    assert totals.where((F.col("k") != 1) | (F.col("g") != 4)).count() == 0


@pytest.fixture(scope="module")
def exact(small_dir):
    return duck(small_dir)


def test_daily_visitor_estimates_within_five_percent(spark, small_dir, exact):
    got = {(r.store_id, r.date): (r.footfall, r.visitors_est)
           for r in approx_jobs.approx_daily_visitors(spark, small_dir).collect()}
    want = exact.execute("""SELECT store_id, CAST(timezone('UTC', ts) AS DATE), count(*), count(DISTINCT user_id)
                            FROM ping_log GROUP BY ALL""").fetchall()
    assert len(got) == len(want)
    for store, date, n, distinct in want:
        footfall_n, est = got[(store, date)]
        assert footfall_n == n
        assert abs(est - distinct) <= 0.05 * distinct


def test_dwell_quantiles_within_rank_error(spark, small_dir, exact):
    dwells = {}
    for store, d in exact.execute("""SELECT store_id, epoch(max(ts)) - epoch(min(ts)) FROM ping_log
                                      WHERE user_id IS NOT NULL
                                      GROUP BY store_id, CAST(timezone('UTC', ts) AS DATE), user_id""").fetchall():
        dwells.setdefault(store, []).append(d)
    rows = approx_jobs.approx_dwell_quantiles(spark, small_dir).collect()
    assert len(rows) == len(dwells)
    for r in rows:
        values = sorted(dwells[r.store_id])
        assert r.visits == len(values)
        for q, est in ((0.5, r.p50_s), (0.9, r.p90_s)):
            target = q * len(values)
            slack = 0.01 * len(values) + 1
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_top_products_are_exact(spark, small_dir, exact):
    got = sorted(tuple(r) for r in approx_jobs.approx_top_products(spark, small_dir).collect())
    want = exact.execute("""
        WITH l AS (SELECT store_id, timezone('UTC', ts) AS ts, UNNEST(items) AS i FROM checkout_log),
        c AS (SELECT store_id, CAST(year(ts) AS INT) y, CAST(month(ts) AS INT) m, i.product_id p, count(*) n
              FROM l WHERE i.product_id IS NOT NULL GROUP BY ALL)
        SELECT store_id, y, m, CAST(r AS INT), p, n FROM (
          SELECT *, row_number() OVER (PARTITION BY store_id, y, m ORDER BY n DESC, p) r FROM c) WHERE r <= 10
    """).fetchall()
    assert got == sorted(want)


def test_propensity_beats_chance_on_later_visits(spark, small_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = approx_jobs.conversion_propensity(spark, small_dir)
    rows = scored.select("label", "probability", "split").collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    assert {r.split for r in rows} == {"train", "test"}
    held_out = scored.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability",
                                        labelCol="label").evaluate(held_out)
    assert auc > 0.5


def test_funnel_has_the_periods_with_pings_only(spark):
    pings = spark.createDataFrame(
        [("s1", T0, "u1", "r1"), ("s1", T0, "u2", "r9"), ("s1", T0 + dt.timedelta(days=1), None, "r1")],
        "store_id string, ts timestamp, user_id string, rack_id string")
    sales = spark.createDataFrame(
        [("s1", T0, "u1"), ("s1", T0, "u2"), ("s1", T0, "u3"), ("s1", T0 + dt.timedelta(days=2), "u1"),
         ("s2", T0, "u1")], "store_id string, ts timestamp, user_id string")
    funnel = dashboard.footfall_funnel(pings, sales, spark.createDataFrame([("r1",)], "rack_id string"))
    assert sorted((r.store_id, r.grain, r.day or 0, r.total, r.interested, r.converted, r.failed)
                  for r in funnel.collect()) == [
        ("s1", "day", 11, 2, 1, 1, 0), ("s1", "day", 12, 0, 0, 0, 0),
        ("s1", "month", 0, 2, 1, 1, 0), ("s1", "year", 0, 2, 1, 1, 0)]


def test_dashboard_payloads_are_one_json_document_per_report(spark, small_dir):
    import json

    from aislewise.plans import dashboard_jobs

    docs = dashboard_jobs.dashboard_payloads(spark, small_dir).collect()
    keys = [(r.store_id, r.grain, r.year, r.month, r.day, r.report) for r in docs]
    assert len(keys) == len(set(keys))
    funnel = dashboard_jobs.footfall_funnel(spark, small_dir).count()
    assert sum(1 for r in docs if r.report == "footfall_funnel") == funnel
    for r in docs:
        payload = json.loads(r.payload)
        if r.report == "trends":
            assert payload["sale"] or payload["footfall"]
            for rows in payload.values():
                assert [x["rank"] for x in rows] == list(range(1, len(rows) + 1))
        else:
            assert payload["rows"]
    assert {r.report for r in docs} == {"trends", "footfall_funnel", "sales_footfall_timeline",
                                        "category_conversion"}


def test_category_dwell_counts_stays_between_pings_at_one_category(spark):
    dim = spark.createDataFrame([("r1", "Tea"), ("r2", "Tea"), ("r2", "Jam")],
                                "rack_id string, category_name string")
    at = dt.datetime(2024, 3, 1, 23, 50)
    pings = spark.createDataFrame(
        [("s", "u", at + dt.timedelta(minutes=m), r) for m, r in
         [(0, "r1"), (0, "r1"), (5, "r2"), (15, "r2"), (16, None), (17, "r2"), (47, "r2"), (50, "r1")]]
        + [("s", None, at, "r1")], "store_id string, user_id string, ts timestamp, rack_id string")
    got = sorted((str(r.date), r.category_name, r.dwell_s, r.shoppers)
                 for r in shoppers.category_dwell(pings, dim).collect())
    assert got == [("2024-03-01", "Jam", 600.0, 1), ("2024-03-01", "Tea", 900.0, 1),
                   ("2024-03-02", "Tea", 180.0, 1)]


def test_distinct_shopper_estimates_hold_for_many_small_groups(spark):
    from aislewise.operators import approx

    pings = spark.range(60_000).selectExpr(
        "concat('s', id % 6000) AS store_id", "timestamp'2024-05-01 08:00:00' AS ts",
        "concat('u', id DIV (1 + id % 7)) AS user_id")
    exact = pings.groupBy("store_id").agg(F.countDistinct("user_id").alias("n"))
    off = approx.approx_daily_visitors(pings).join(exact, "store_id").where("abs(visitors_est - n) > 0.05 * n")
    assert off.count() == 0


def test_visit_sessions_split_at_the_gap(spark):
    base = dt.datetime(2024, 1, 1, 9, 59, 0)
    offsets = [0, 0, 120, 120 + 1799, 120 + 1799 + 1800, 100_000, 100_001]
    rows = [("s1", "u1", base + dt.timedelta(seconds=o)) for o in offsets]
    rows += [("s2", "u1", base), ("s1", None, base)]
    pings = spark.createDataFrame(rows, "store_id string, user_id string, ts timestamp")
    got = sorted((r.store_id, r.visit_no, r.pings, r.dwell_s)
                 for r in shoppers.visit_sessions(pings).collect())
    assert got == [("s1", 1, 4, 1919), ("s1", 2, 1, 0), ("s1", 3, 2, 1), ("s2", 1, 1, 0)]


def test_legacy_switches(spark):
    rows = [("u1", "o", "s", dt.datetime(2016, m, 11, 9)) for m in (10, 11, 11)]
    pings = spark.createDataFrame(rows, "user_id string, org_id string, store_id string, ts timestamp")
    assert footfall.on_day(pings, "2016-11-11").count() == 2
    assert footfall.on_day(pings, "2016-11-11", legacy=True).count() == 3
    yearly = shoppers.visitors(pings, "year").collect()
    assert [(r.visit_count, r.visitor_type) for r in yearly] == [(3, "repeat")]
    legacy = sorted((r.visit_count, r.visitor_type) for r in shoppers.visitors(pings, "year", legacy=True).collect())
    assert legacy == [(1, "new"), (2, "repeat")]


def test_estimated_visitors_count_an_empty_id(spark):
    pings = spark.createDataFrame([("s", T0, u) for u in ("", "a", "b", None, "a")], "store_id string, ts timestamp, user_id string")
    day = approx.approx_daily_visitors(pings).first()
    assert (day.footfall, round(day.visitors_est)) == (5, 3)

"""Offers for missed sales, and how likely shoppers are to return.

All shoppers, racks and feed lines are made up for the test.
"""

import datetime as dt
import json
import os

import numpy as np
import pandas as pd

from aislewise.operators.returns import return_propensity
from aislewise.sinks.versions import finished
from aislewise.sources.tables import read_folder_stream
from aislewise.streaming.offers import MissedSaleOffers, follow_up
from oracle import  rows_of_spark
from test_streaming import replay_last_batch

FEED = "seq long, value string"


def ping(user, rack, time):
    return json.dumps({"eventType": "LocationEvent", "event": {
        "userId": user, "orgId": "o", "storeId": "s", "rackId": rack, "createdStamp": time}})


def checkout(user, time, *categories):
    return json.dumps({"eventType": "CheckOutEvent", "event": {
        "userId": user, "orgId": "o", "storeId": "s", "orderItems": [{"categoryId": c} for c in categories],
        "createdStamp": time}})


def test_each_offer_is_made_once_and_withdrawn_by_a_late_purchase(spark, scratch_dir):
    dim = spark.createDataFrame([("r1", "s", 1, "tea"), ("r1", "s", 2, "jam"), ("r2", "s", 3, "tea"), ("r3", "s", 4, None)],
                                "rack_id string, store_id string, category_id long, category_name string")
    batches = [
        [ping("ann", "r1", "2024-05-01 10:00:00")] * 2 + [checkout("bo", "2024-05-01 12:00:00", "1", "99", None),
                                                          ping("ann", "r3", "2024-05-01 10:01:00"), "{"],
        [ping("bo", "r1", "2024-05-01 09:00:00"), ping("ann", "r1", "2024-05-01 10:30:00"),
         checkout("ann", "2024-05-02 00:00:00", 2)],
        [checkout("ann", "2024-05-01 23:59:59", 3), ping("ann", "r1", "2024-05-01 08:00:00")],
        [ping("ann", "r2", "2024-05-01 11:00:00"), ping("cy", "r2", "2024-05-01 11:00:00"),
         checkout("cy", "2024-05-01 11:05:00", 1)],
    ]
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "offers")
    schema = spark.createDataFrame([], FEED).schema
    offers = MissedSaleOffers(spark, out, dim, compact_every=2)

    def run():
        offers.start(read_folder_stream(spark, landing, schema, 1)).awaitTermination()

    def messages():
        return sorted((r.user_id, r.category_name, r.action) for r in offers.outbox().collect())

    assert offers.outbox().count() == offers.missed_sales().count() == 0
    for n, lines in enumerate(batches):  # each run restarts from the checkpoint
        rows = spark.createDataFrame(list(enumerate(lines)), FEED)
        rows.coalesce(1).write.mode("append").parquet(landing)
        run()
        if n == 1:
            assert messages() == [("ann", "jam", "offer"), ("ann", "tea", "offer"), ("bo", "jam", "offer")]
    expected = [("ann", "jam", "offer"), ("ann", "tea", "offer"), ("ann", "tea", "withdraw"), ("bo", "jam", "offer")]
    day = dt.date(2024, 5, 1)
    standing = {("s", day, "ann", "jam", dt.datetime(2024, 5, 1, 10, 30)), ("s", day, "bo", "jam", dt.datetime(2024, 5, 1, 9))}
    assert messages() == expected and set(map(tuple, offers.missed_sales().collect())) == standing
    assert finished(spark, f"{out}/offers", "total_to") == [1]
    assert offers.outbox().select("offer_id").distinct().count() == 3
    replay_last_batch(os.path.join(out, "_checkpoint"))
    run()
    assert messages() == expected and set(map(tuple, offers.missed_sales().collect())) == standing


def test_offers_of_unnamed_shoppers_and_repeated_lines():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state, key = State(), ("s", dt.date(2024, 5, 1), None)
    signals = [("tea", False, 5), ("tea", False, 5), ("", False, 2**60 + 1), ("jam", True, 1)]
    batch = pd.DataFrame(signals, columns=["category_name", "bought", "at"])
    changes, = follow_up(key, iter([batch]), state)
    # Kept as plain values: no column's type is guessed from its rows.
    assert set(changes.dtypes) == {np.dtype(object)}
    assert changes.values.tolist() == [[*key, "", 2**60 + 1, False, "offer"], [*key, "tea", 5, False, "offer"]]
    again, = follow_up(key, iter([batch, batch.assign(bought=True)]), state)
    assert again["action"].tolist() == ["withdraw", "withdraw"]
    assert list(follow_up(key, iter([batch]), state)) == [] and list(follow_up(key, iter([batch[:0]]), state)) == []


def test_return_scores_beat_one_score_for_all_and_use_earlier_days_only(spark):
    rng = np.random.default_rng(5)
    last = dt.date(2024, 12, 31)
    # Of 1,200 shoppers a third come every other week or so, the others twice a year.
    rows = [(f"u{u}", dt.datetime.combine(last - dt.timedelta(days=int(d)), dt.time(9)))
            for u in range(1200) for d in np.flatnonzero(rng.random(400) < (0.07 if u % 3 == 0 else 0.005))]
    rows += [("u0", dt.datetime(2024, 12, 31, 23, 59)), (None, dt.datetime(2024, 12, 1))]
    pings = spark.createDataFrame(rows, "user_id string, ts timestamp")
    made = return_propensity(pings).toPandas()
    test, future = made[made.kind == "test"].set_index("user_id"), made[made.kind == "future"]
    cut = dt.datetime(2024, 12, 4)
    assert set(test.index) == {u for u, t in rows if u and t < cut} and test.index.is_unique
    assert set(future.user_id) == {u for u, _ in rows if u} and future.user_id.is_unique
    came = {u for u, t in rows if u and t >= cut}
    assert all(r.returned == (u in came) for u, r in test.iterrows()) and future.returned.isna().all()
    assert made.score.between(0, 1).all()
    returned = test.returned.astype(float)
    assert ((test.score - returned) ** 2).mean() < 0.8 * returned.var(ddof=0)

    earlier = pings.where((pings.ts < cut) | (pings.user_id == "u0"))  # the others no longer return
    again = return_propensity(earlier).where("kind = 'test'").toPandas().set_index("user_id")
    assert np.allclose(again.score.sort_index(), test.score.sort_index(), atol=1e-6)


def test_return_scores_of_short_histories(spark):
    pings = spark.createDataFrame([("a", dt.datetime(2024, 1, 1)), ("", dt.datetime(2024, 1, 28)), ("", dt.datetime(2024, 1, 28))],
                                  "user_id string, ts timestamp")
    _, rows = rows_of_spark(return_propensity(pings))
    assert rows == {("a", "future", None, 0.5): 1, ("", "future", None, 0.5): 1}
    # An unknown shopper's ping still moves the last four weeks.
    later = pings.union(spark.createDataFrame([(None, dt.datetime(2024, 2, 5))], pings.schema))
    _, rows = rows_of_spark(return_propensity(later))
    assert rows == {("a", "test", False, 0.5): 1, ("a", "future", None, 0.3333): 1, ("", "future", None, 0.3333): 1}
    assert return_propensity(pings.limit(0)).count() == 0

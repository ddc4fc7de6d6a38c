"""Streams equal the batch definition whatever the batching, after a restart
and after a replayed batch."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aislewise.operators import decode, enrich, shoppers
from aislewise.sinks.versions import BatchSums, Snapshot, finished
from aislewise.sources.tables import read_folder_stream
from aislewise.streaming import pipelines as P
from aislewise.streaming.store_profile import  StoreProfile
from oracle import assert_same, duck, sql_text


def split_table(src_dir, name, dest, parts):
    """Write a table as ``parts`` Parquet files, in row order, one per batch."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def stage(src_dir, name, dest, paths, upto):
    """Make the first ``upto`` parts visible to the stream (hard links)."""
    os.makedirs(dest, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(dest, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def replay_last_batch(checkpoint):
    """Forget the commit of the last batch so that a restart runs it again."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def feed_parts(spark, small_dir, scratch_dir):
    parts = split_table(small_dir, "store_events", os.path.join(scratch_dir, "parts"), 3)
    schema = spark.read.parquet(os.path.join(small_dir, "store_events.parquet")).schema
    return parts, schema


def small_dim(spark, small_dir):
    return enrich.rack_category_dim(spark.read.parquet(f"{small_dir}/racks.parquet"),
                                    spark.read.parquet(f"{small_dir}/categories.parquet"))


def test_batch_sums_are_equal_before_and_after_compaction(spark, scratch_dir):
    def add(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    def write(log, batch, n):
        log.write(spark.createDataFrame([("a", n), (str(batch), 1)], "k string, n long"), batch)

    def got(log):
        return {r.k: r.n for r in log.read().collect()}

    path = os.path.join(scratch_dir, "sums")
    log = BatchSums(spark, path, add, "k string, n long", every=4)
    assert got(log) == {}
    expected = {"a": 0}
    for batch in range(14):
        write(log, batch, batch)
        write(log, batch, batch)  # a replay replaces its own sums
        expected["a"] += batch
        expected[str(batch)] = 1
        assert got(log) == expected
    assert finished(spark, path, "total_to") == [3, 7, 11]
    assert finished(spark, path, "batch_id") == [7, 8, 9, 10, 11, 12, 13]
    os.makedirs(os.path.join(path, "total_to=12"))  # a total whose write never ended
    os.makedirs(os.path.join(path, "batch_id=14"))
    assert got(BatchSums(spark, path, add, "k string, n long")) == expected


def test_readers_keep_the_old_snapshot_until_the_new_one_is_whole(spark, scratch_dir):
    path = os.path.join(scratch_dir, "snapshot")
    snapshot = Snapshot(spark, path)
    for n in range(4):
        snapshot.publish(spark.range(n + 1))
        assert snapshot.read().count() == n + 1
    before = snapshot.read()
    os.makedirs(os.path.join(path, "version=4"))  # a version whose write never ended
    assert Snapshot(spark, path).read().count() == before.count() == 4
    snapshot.publish(spark.range(9))
    assert before.count() == 4 and snapshot.read().count() == 9


def test_streams_read_tables_stored_as_part_files(spark, small_dir, scratch_dir):
    from aislewise.plans import stream_jobs

    for name in ("store_events", "ping_log", "racks", "categories"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (stream_jobs.ping_archive_by_date, stream_jobs.ping_time_buckets,
                stream_jobs.v1_daily_counts_stream):
        assert job(spark, scratch_dir).count() == job(spark, small_dir).count() > 0


def test_profile_of_a_feed_without_matching_lines_is_empty(spark, scratch_dir):
    dim = spark.createDataFrame([], "rack_id string, store_id string, category_id long, category_name string")
    feed = spark.createDataFrame([(1, "{}")], "seq long, value string")
    profile = StoreProfile(spark, os.path.join(scratch_dir, "profile"), dim)
    assert profile.profile().count() == 0
    profile.process_batch(feed, 0)
    assert profile.profile().count() == profile.visitors("month").count() == 0


def test_alerts_are_sent_once(spark, small_dir, scratch_dir):
    parts = split_table(small_dir, "cart_lines", os.path.join(scratch_dir, "parts"), 3)
    landing = os.path.join(scratch_dir, "landing")
    stage(small_dir, "cart_lines", landing, parts, 3)
    schema = spark.read.parquet(f"{small_dir}/cart_lines.parquet").schema
    allergens = spark.read.parquet(f"{small_dir}/allergens.parquet")
    out = os.path.join(scratch_dir, "alerts")

    def run():
        P.allergen_alerts(read_folder_stream(spark, landing, schema, 1), allergens, out).awaitTermination()

    run()
    replay_last_batch(os.path.join(out, "_checkpoint"))
    run()
    alerts = P.read_or_empty(spark, f"{out}/outbox", P.ALERT_SCHEMA).drop("batch_id")
    assert alerts.count() == alerts.select("user_id", "product_id").distinct().count()
    assert_same(alerts.select("alert_id", "user_id", "product_id", "message"), duck(small_dir),
                sql_text("allergen_alert_stream"))


def test_running_extrema_and_sliding_windows(spark, scratch_dir):
    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    # Made up for the test: a refund beside two sales, and pings in seconds 1, 4 and 5.
    checkouts = spark.createDataFrame([("s1", 80.5), ("s1", -12.0), ("s1", 3.25), ("s2", None)],
                                      "store_id string, invoice_amount double")
    src = os.path.join(scratch_dir, "checkouts")
    checkouts.write.parquet(src)
    out = os.path.join(scratch_dir, "extrema")
    P.running_extrema(spark.readStream.schema(checkouts.schema).parquet(src), out).awaitTermination()
    got = {r.store_id: (r.max_value, r.min_value) for r in P.read_extrema(spark, out).collect()}
    assert got == {"s1": (80.5, -12.0), "s2": (None, None)}

    rows = [(base + dt.timedelta(seconds=s),) for s, k in [(1, 4), (4, 1), (5, 6)] for _ in range(k)]
    pings = spark.createDataFrame(rows, "ts timestamp")
    psrc = os.path.join(scratch_dir, "pings")
    pings.write.parquet(psrc)
    wout = os.path.join(scratch_dir, "windows")
    P.sliding_counts(spark.readStream.schema(pings.schema).parquet(psrc), wout).awaitTermination()
    got = {(r.window_start - base).total_seconds(): r.n
           for r in P.read_running_counts(spark, wout, ["window_start", "window_end"]).collect()}
    assert got == {0.0: 4, 2.0: 1, 4.0: 7}


def test_subtract_batches_and_line_stream(spark, scratch_dir):
    from aislewise.sources.streams import line_stream

    left_dir, right_dir = os.path.join(scratch_dir, "left"), os.path.join(scratch_dir, "right")
    os.makedirs(left_dir)
    os.makedirs(right_dir)
    # Made up for the test: scanned shelf labels, less those printed anew.
    batches = [(["oats", "oats", "rice 1kg"], ["rice 1kg"]), (["tea"], ["tea"]), (["jam"], ["oats"]),
               (["oats"], ["jam", "tea"])]
    for i, (lv, rv) in enumerate(batches):
        for folder, values in ((left_dir, lv), (right_dir, rv)):
            path = os.path.join(folder, f"{i}.txt")
            with open(path, "w") as f:
                f.write("\n".join(values) + "\n")
            os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))  # arrival order
    out = os.path.join(scratch_dir, "subtract")
    left = line_stream(spark, left_dir, max_files_per_trigger=1)
    right = line_stream(spark, right_dir, max_files_per_trigger=1)
    P.subtract_batches(left, right, out).awaitTermination()
    got = sorted((r.batch_id, r.value) for r in spark.read.parquet(f"{out}/kept").collect())
    assert got == [(0, "oats"), (0, "oats"), (2, "jam"), (3, "oats")]

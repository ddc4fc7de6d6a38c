"""Sources and sinks: each write reads back intact."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislewise.sinks.files import overwrite_partitions, write_batch_folder
from aislewise.sources import catalog, files


def test_delimited_and_whole_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "text")
    os.makedirs(folder)
    # Made up for the test: shelf temperatures by fridge.
    one, two = "north wall|door, 4.5\nisland\n", "cellar|, -18,stale,x\n"
    for name, text in (("a.txt", one), ("b.txt", two)):
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    rows = files.read_delimited(spark, folder, ["fridge", "celsius"], trim=("celsius",))
    assert sorted((r.fridge, r.celsius) for r in rows.collect()) == [
        ("cellar|", "-18"), ("island", None), ("north wall|door", "4.5")]
    whole = files.read_whole_files(spark, folder)
    got = {os.path.basename(r.path): r.content for r in whole.collect()}
    assert got == {"a.txt": one, "b.txt": two}


def test_csv_and_json_inference(spark, scratch_dir):
    csv = os.path.join(scratch_dir, "t.csv")
    with open(csv, "w") as f:
        f.write("userid,rackid,time\nu1,r1,2016-11-22 10:00:00\nu1,r2,2016-11-22 10:01:00\n")
    df = files.read_csv_inferred(spark, csv)
    assert dict(df.dtypes)["time"] == "timestamp" and df.count() == 2
    js = os.path.join(scratch_dir, "fridges.json")
    with open(js, "w") as f:
        f.write('{"celsius":-18.5,"open":true}\n{"fridge":"island"}\n{"celsius":4}\n')
    found = files.read_json_inferred(spark, js)
    assert dict(found.dtypes) == {"celsius": "double", "fridge": "string", "open": "boolean"}
    assert found.agg(F.min("celsius"), F.count("open")).first() == (-18.5, 1)


def test_partitioned_json_reads_back_by_name(spark, scratch_dir):
    out = os.path.join(scratch_dir, "records")
    df = spark.createDataFrame([(1, "ok", "a"), (2, "late", "b"), (2, "ok", "c")],
                               "id int, status string, source string")
    df.write.partitionBy("id").json(out)
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("status", T.StringType()),
                           T.StructField("source", T.StringType())])
    back = files.read_json_partitioned(spark, out, schema).select("id", "status", "source")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_batch_folders_replace_on_replay(spark, scratch_dir):
    out = os.path.join(scratch_dir, "batches")
    a = spark.createDataFrame([(1,), (2,)], "x int")
    write_batch_folder(a, out, 0)
    write_batch_folder(a, out, 1)
    write_batch_folder(a.where(F.col("x") == 1), out, 1)  # batch 1 replayed with other content
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(1, 0), (1, 1), (2, 0)]


def test_dynamic_partition_overwrite_keeps_other_dates(spark, scratch_dir):
    out = os.path.join(scratch_dir, "summary")
    first = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", 2)], "d string, n int")
    overwrite_partitions(first, out, ["d"])
    overwrite_partitions(spark.createDataFrame([("2024-01-02", 5)], "d string, n int"), out, ["d"])
    got = sorted((str(r.d), r.n) for r in spark.read.parquet(out).collect())
    assert got == [("2024-01-01", 1), ("2024-01-02", 5)]


def test_catalog_table_and_cached_view(spark, scratch_dir):
    df = spark.createDataFrame([("u1", 1), ("u2", 2)], "user_id string, n int")
    df.write.mode("overwrite").option("path", os.path.join(scratch_dir, "t")).saveAsTable("roundtrip_t")
    assert sorted(tuple(r) for r in catalog.read_catalog_table(spark, "roundtrip_t").collect()) == [
        ("u1", 1), ("u2", 2)]
    out = catalog.sql_over_view(spark, df, "roundtrip_v", "SELECT sum(n) AS s FROM roundtrip_v", cache=True)
    assert out.first().s == 3
    assert spark.catalog.isCached("roundtrip_v")

"""The whole corpus pipeline on small tables made up for the test."""

import os
import random
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, n_removed int, item_ids string"


def words(seed, n, letters="abcdefghij"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(n))


def tables(spark, folder, rows, items):
    rows = [(i, t, lang, "s", None if t is None else len(t), 0.5, -1, "x") for i, t, lang in rows]
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect(spark, scratch_dir):
    clean = [(i, words(i, 80), "aa") for i in range(40)] + [(i, words(i, 80, "klmnopqrst"), "bb") for i in range(40, 80)]
    passage, item = "\n".join(words(900 + i, 9) for i in range(4)), words(950, 30)
    odd = [(100, None, "aa"), (101, "", "aa"), (102, "12 ?! 3", None), (103, words(5, 80, "ßþðøæłŋħ"), None),
           (104, clean[3][1] + " tail", "aa"), (7, clean[7][1], "aa"),
           (105, words(960, 60) + "\n" + passage, "aa"), (106, words(961, 60) + "\n" + passage, None),
           (107, words(970, 80) + " " + item + " " + words(971, 80), "aa"), (None, words(980, 80), None),
           (108, words(990, 20_000), "aa")]
    folder = tables(spark, scratch_dir, clean + odd, [(1, item), (2, None), (None, "x y z")])
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(got) == {*range(80), 105, 106, 108, None}
    assert got[105].text.endswith(passage) and got[106].text == words(961, 60)
    assert all(r.lossless and len(r.token_ids) and r.n_chars == len(r.text) for r in got.values())
    assert {(r.score, r.n_removed, r.item_ids) for r in got.values()} == {(0.5, -1, "x")}


@pytest.mark.parametrize("rows", [[], [(1, words(1, 80), None), (2, None, None), (3, "", None), (3, "", None)]])
def test_tables_without_rows_or_languages(spark, scratch_dir, rows):
    got = corpus_pipeline.run(spark, tables(spark, scratch_dir, rows, [])).collect()
    assert [r.doc_id for r in sorted(got, key=lambda r: r.doc_id)] == ([1, 2] if rows else [])

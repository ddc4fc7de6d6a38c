"""Lexical search, hard negatives and document fingerprints against brute
force, on small rows made up for the tests."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.llm import fingerprints, hard_negatives, lexical_search
from aislewise.llm.common import prepare_workers

DOC = "doc_id long, text string"


@pytest.fixture(autouse=True)
def workers(spark):
    prepare_workers(spark)


def words(seed, n, kinds=300):
    pick = random.Random(seed)
    return " ".join(f"w{int(kinds * pick.random() ** 3)}" for _ in range(n))


def ranked(texts, items, most):
    """Every document scored in full for every item."""
    docs = [(i, Counter(lexical_search.terms_of(t))) for i, t in texts if i is not None and lexical_search.terms_of(t)]
    total, held = sum(c.total() for _, c in docs), Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, counts in docs:
            norm = 50 + 50 * counts.total() * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * norm))
                        for t in set(lexical_search.terms_of(text)) if t in counts)
            scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score)
                for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1)]
    return sorted(out)


def test_terms():
    assert lexical_search.terms_of("A-b_C ÉÀ 3x\x00日本 z!") == ["a", "b", "c", "ÉÀ", "3x", "日本", "z"]
    assert lexical_search.terms_of(None) == lexical_search.terms_of("_ \n") == []


@pytest.mark.parametrize("size", [40, 1 << 21])
def test_search_equals_scoring_every_document(spark, monkeypatch, size):
    monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", size)
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    texts = [(i, words(i, 5 + i % 60)) for i in range(400)]
    texts += [(401, None), (402, ""), (403, "?!"), (404, "w1 " * 5000), (None, words(1, 20)), (7, texts[7][1]),
              (405, texts[9][1]), (406, texts[9][1]), (407, "W299 w299")]
    items = [(1, words(900, 12)), (2, "w299 w298 w0 w1 w2"), (3, "nowhere"), (5, texts[9][1]), (6, "w0")]
    docs = spark.createDataFrame([(*t, 3, "x") for t in texts], DOC + ", score int, term string").repartition(3)
    asked = spark.createDataFrame([(4, None), (None, "w1"), *items, items[0]], "item_id long, text string")
    for most in (5, 500):
        got = sorted(tuple(r) for r in lexical_search.rank_documents(docs, asked, most).collect())
        assert got == ranked(texts, items, most)
    assert lexical_search.rank_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(docs, asked.limit(0)).count() == 0


def test_low_lists_are_not_unpacked_as_a_whole():
    # One rare term decides; the common one is in every document.
    writer = lexical_search.SegmentWriter(None)
    for i in range(20_000):
        writer.add(i, "common filler" + " rare" * (i in (5, 9000)))
    weights = lexical_search.Weights(20_000, 40_002, {"common": 15_000, "rare": 2})
    reader = lexical_search.SegmentReader(type("Row", (), writer.segment()), weights)
    ids, scores = reader.search(["common", "rare"], 2, 1)
    assert ids.tolist() == [5, 9000] and scores[0] == scores[1]
    assert len(reader.open) == 3


def test_index_without_known_queries_keeps_every_term(spark):
    docs = spark.createDataFrame([(i, words(i, 30)) for i in range(50)], DOC)
    index = lexical_search.index_documents(docs)
    kept = {r.t for r in index.select(F.explode("terms").alias("t")).collect()}
    assert kept == {t for r in docs.collect() for t in r.text.split()}


def test_curve_visits_neighbours():
    for dims, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        places = [p.tobytes() for p in hard_negatives.curve_places(cells, bits)]
        order = sorted(range(len(places)), key=places.__getitem__)
        assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("block", [16, 1024])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_SCAN", 7)
    pick = np.random.default_rng(5)
    centres = pick.standard_normal((6, 8))
    x = (centres[pick.integers(0, 6, 300)] + 0.4 * pick.standard_normal((300, 8))).astype(np.float32)
    x[50:90] = x[50]  # equal vectors: ties go to smaller ids
    labels = pick.integers(0, 3, 300)
    labels[7] = 9  # an anchor without any other row of its label
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, labels))]
    odd = [(1000, None, 1), (1001, x[0].tolist(), None), (1010, [float("nan")] * 8, 1), (1020, [None] + [1.0] * 7, 1),
           (None, x[1].tolist(), 1), (1030, [1.0, 2.0], 1), rows[10]]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows + odd],
                                  "vec_id long, embedding array<float>, label int, rank int, window int")
    whole, ids, expected = np.floor(x.astype(float) * 256).astype(int), np.arange(300), []
    anchors = [i for i in ids if i % 10 in (0, 7)]
    for a in anchors:
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            expected += [(a, p, r, i, scores[p], scores[i]) for r, i in enumerate(fit[:10], 1)]
    asked = F.col("vec_id") % 10
    got = hard_negatives.mine_hard_negatives(table, (asked == 0) | (asked == 7)).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(map(int, r)) for r in expected)
    assert hard_negatives.mine_hard_negatives(table.limit(0), asked == 0).count() == 0


def test_zone_maps_leave_far_blocks_unread():
    near, far = np.array([10, 10]), np.array([-10, 5])
    anchors = hard_negatives.pd.DataFrame({"anchor_id": [1, 2], "label": [0, 0], "vector": [near, far]})
    search = hard_negatives.ScoreWindows(anchors, np.array([[150], [150]]), np.array([[900], [900]]), 3, False)
    floor = np.full((2, 1), hard_negatives.NEVER)
    assert search.reaching(1, np.array([8, 8]), np.array([12, 12]), floor).tolist() == [0]
    assert search.reaching(0, np.array([8, 8]), np.array([12, 12]), floor).tolist() == []
    assert search.reaching(1, np.array([90, 90]), np.array([99, 99]), floor).tolist() == []


def test_fingerprints_add_up_in_any_order(spark):
    parts = [words(i, 20 + i) for i in range(8)] + ["", "", "one", "日本語の文", "\x00 é😀"]
    mixed = random.Random(3).sample(parts, len(parts))
    texts = {"all": "\n".join(parts), "mixed": "\n".join(mixed), "first": "\n".join(parts[:4]),
             "rest": "\n".join(parts[4:]), "less": "\n".join(parts[:-3] + parts[-2:]), "none": None, "empty": "",
             "other": words(99, 300), "long": words(98, 60_000), "space": " "}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "name string, text string, fingerprint int")
    made = fingerprints.fingerprint_documents(docs).select("name", "fingerprint")
    one = {r.name: r.fingerprint for r in made.collect()}
    assert one["all"] == one["mixed"] and one["none"] == one["empty"]
    assert len({tuple(v) for v in one.values()}) == len(texts) - 2
    pairs = made.toDF("a", "own").join(made.toDF("b", "theirs"), F.lit(True)).select(
        "a", "b", fingerprints.with_paragraphs(F.col("own"), F.col("theirs")).alias("sum"),
        fingerprints.without_paragraphs(F.col("own"), F.col("theirs")).alias("rest"),
        fingerprints.likeness(F.col("own"), F.col("theirs")).alias("near"))
    got = {(r.a, r.b): r for r in pairs.collect()}
    assert got["first", "rest"].sum == one["all"]
    assert got["all", "first"].rest == one["rest"]
    assert all(r.near == 1 for (a, b), r in got.items() if one[a] == one[b])
    assert got["all", "less"].near > 0.9 > 0.4 > got["all", "other"].near
    assert all(0 <= r.near <= 1 for r in got.values())


def test_fingerprints_stay_in_the_jvm(spark):
    plan = fingerprints.fingerprint_documents(spark.createDataFrame([(1, "a")], DOC))._jdf.queryExecution().toString()
    assert "Python" not in plan

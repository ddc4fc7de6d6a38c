"""Corpus operators against brute-force versions, on small rows made up for
the tests: nulls, empty and long texts, repeated rows and clashing columns."""

import glob
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.llm import bpe, credentials, decontamination, jobs, language_id, line_dedup, passages
from aislewise.llm import quality, simhash, toxicity, vector_search
from aislewise.llm.common import prepare_workers

DOC = "doc_id long, text string"


@pytest.fixture(autouse=True)
def workers(spark):
    prepare_workers(spark)


def words(seed, n, letters="abcdefghij"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with extra columns that clash with the operators' own."""
    rows = [(1, None), (2, ""), (3, "  \n\t"), (4, "one"), (5, words(1, 30_000)), (6, words(2, 80)),
            (6, words(2, 80)), (None, words(3, 80)), (7, "日本語 \x00 😀 é"), (8, "a\n\n\n\n\nb")]
    return spark.createDataFrame([(*r, 5, "x", 1.5, "y") for r in rows],
                                 DOC + ", n long, lang string, score double, first string")


def test_odd_rows_pass_every_operator(spark, odd_docs):
    empty = odd_docs.limit(0)
    items = spark.createDataFrame([(1, words(2, 80)[40:200]), (2, None), (3, "a b")], "item_id long, text string")
    labels = spark.createDataFrame([(4, 1, 0), (6, 0, 1), (9, None, None)], "doc_id long, quality int, toxic int")
    vocabulary = bpe.load_vocabulary(jobs.tokenizer_path())

    def judged(docs):
        measured = quality.document_statistics(docs)
        return quality.score_quality(measured, quality.fit_quality(measured, labels))

    operators = {
        "language": lambda d: language_id.identify_language(d, language_id.fit_models(d)),
        "lines": line_dedup.remove_repeated_lines, "simhash": simhash.near_duplicates,
        "passages": passages.remove_repeated_passages, "secrets": credentials.find_secrets,
        "bpe": lambda d: bpe.decode_tokens(bpe.encode_texts(d, vocabulary), vocabulary),
        "both ways": lambda d: bpe.round_trip(d, vocabulary).where("decoded = coalesce(text, '')"),
        "quality": judged, "items": lambda d: decontamination.find_test_items(d, items),
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, labels)),
    }
    for name, operator in operators.items():
        assert len(operator(odd_docs).collect()) == 10, name
        assert operator(empty).count() == 0, name


def test_languages_are_told_apart_and_noise_is_rejected(spark):
    makers = {"aa": "abcdefg", "bb": "efghijk"}
    rows = [(i, words(i, 60, makers[lang]), lang) for i in range(60) for lang in makers]
    models = language_id.fit_models(spark.createDataFrame(rows, DOC + ", lang string"))
    asked = [(1, words(900, 40, "abcdefg")), (2, words(901, 40, "efghijk")), (3, "12 ?!"), (4, None),
             (5, words(902, 60, "qwxzv"))]
    got = {r.doc_id: r for r in language_id.identify_language(spark.createDataFrame(asked, DOC), models).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"]
    assert [got[i].accepted for i in range(1, 6)] == [True, True, False, False, False]


def test_blocks_of_models_keep_every_gram(spark):
    # A language with two documents beside one with hundreds, and languages split over several blocks.
    makers = {"aa": ("abcdefghijklmnop", 300), "bb": ("efghijkqrs", 2), "cc": ("stuvwxyz", 40)}
    rows = [(i, words(i, 60, letters), lang) for lang, (letters, n) in makers.items() for i in range(n)]
    labelled = spark.createDataFrame(rows, DOC + ", lang string")
    asked = spark.createDataFrame([(i, words(900 + i, 40, letters)) for i, (letters, _) in enumerate(
        [*makers.values(), ("qwxzv", 0), ("äöü", 0)])] + [(9, None), (10, "12")], DOC)
    whole, split = (language_id.fit_models(labelled, cells) for cells in (1 << 23, 9000))
    assert whole.langs == split.langs == ["aa", "bb", "cc"]
    assert len(whole.files) == 0 and len(split.files) > 3
    one, many = ({r.doc_id: r for r in language_id.identify_language(asked, m).collect()} for m in (whole, split))
    assert [many[i].lang_pred for i in range(3)] == ["aa", "bb", "cc"]
    for i, r in one.items():
        assert (many[i].lang_pred, many[i].accepted) == (r.lang_pred, r.accepted)
        assert many[i].score == pytest.approx(r.score, rel=1e-3)
        assert (many[i].bits_per_letter or 0) == pytest.approx(r.bits_per_letter or 0, rel=1e-4)
    assert np.allclose(whole.training_bits(), split.training_bits(), rtol=1e-4)


def test_kneser_ney_probabilities_add_up_to_one():
    texts = [words(i, 50, "abcd") for i in range(20)]
    grams, counts = np.unique(np.concatenate([language_id.gram_windows([t])[0] for t in texts]), return_counts=True)
    models = language_id.CharacterModels(np.array(["x"] * len(grams), object), grams, counts)
    letters = np.unique(grams & 4095)
    for gram in grams[::97]:
        every = (gram >> 12 << 12) | letters
        assert np.exp2(models.log_probabilities(every)[:, 0]).sum() == pytest.approx(1, abs=0.06)


def test_later_three_line_windows_go(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc\nd\nx"), (2, "q\na\n b\nc\nd\nr"), (3, "a\nb"), (4, "z\nz\nz\nz")], DOC)
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {1: ("a\nb\nc\nd\nx", 0), 2: ("q\nr", 4), 3: ("a\nb", 0), 4: ("z", 3)}


def test_repeated_lines_equal_brute_force(spark):
    pick = random.Random(6)
    texts = ["\n".join(pick.choice([" ", "\t", ""]) + pick.choice("abcd") + pick.choice(["", " ", "\r"])
                       for _ in range(pick.randint(1, 9))) for _ in range(60)] + [None, "", "a\r\nb\r\nc", "a\n\tb\nc"]
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        plain, covered = [line.strip(" \t\r") for line in lines], set()
        for i in range(len(lines) - 2):
            if tuple(plain[i:i + 3]) in seen:
                covered |= {i, i + 1, i + 2}
            seen.add(tuple(plain[i:i + 3]))
        expected[doc_id] = (None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in covered), len(covered))
    docs = spark.createDataFrame(list(enumerate(texts)), DOC)
    assert {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(docs).collect()} == expected


def test_near_duplicates_equal_all_pairs(spark):
    texts = [words(i % 40, 60) + f" end{i % 3}" * (i % 4) for i in range(160)] + [None, "", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOC)
    prints = [simhash.fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:  # smallest id over links, until nothing changes
        new = [min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3) for a in prints]
        if new == root:
            break
        root = new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, root))}
    assert {r.doc_id for r in simhash.keep_first_of_groups(docs).collect()} == set(root)


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    # Fingerprints that differ in 12 places only, so that many agree on each selection of bits.
    monkeypatch.setattr(simhash, "GROUP_VALUES", 12)
    pick = random.Random(9)
    values = sorted({sum(1 << 5 * i for i in range(12) if pick.random() < 0.5) for _ in range(600)})
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    def groups(pairs):
        root.update({v: v for v in values})
        for a, b in pairs:
            a, b = sorted((top(a), top(b)))
            root[b] = a
        return [top(v) for v in values]

    assert groups((r.a, r.b) for r in links) == groups(
        (a, b) for a in values for b in values if 0 < (a ^ b).bit_count() <= 3)


def test_one_document_of_each_group_stays(spark):
    text = words(1, 90)
    docs = spark.createDataFrame([(5, text, 1), (5, text, 2), (5, words(2, 90), 3), (9, text, 4), (None, text, 5),
                                  (None, words(3, 90), 6), (None, None, 7), (8, "", 8)], DOC + ", version int")
    kept = sorted((str(r.doc_id), r.text) for r in simhash.keep_first_of_groups(docs).collect())
    assert kept == sorted([("5", text), ("5", words(2, 90)), ("None", words(3, 90)), ("8", "")])


@pytest.mark.parametrize("common", [2, 20_000])
def test_passages_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(passages, "GROUP_STRETCHES", common)
    shared, filler = words(50, 200), [words(100 + i, 120) for i in range(12)]
    texts = [filler[0] + shared, shared[100:900] + filler[1], filler[2] * 3, filler[3], None, "ab" * 700,
             filler[4] + "é" + shared[:399], *filler[5:], filler[5]]
    seen, raw = {}, [(t or "").encode() for t in texts]
    for b in raw:
        for i in range(len(b) - 399):
            seen[b[i:i + 400]] = seen.get(b[i:i + 400], 0) + 1
    expected = {}
    for number, b in enumerate(raw):
        gone = bytearray(len(b))
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(b, gone) if not g)
        expected[number] = (len(b), len(b) - len(kept), sum(map(len, gone.split(b"\0"))) and
                            sum(1 for run in gone.split(b"\0") if run), kept)
    docs = spark.createDataFrame(list(enumerate(texts)), DOC)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in passages.remove_repeated_passages(docs).collect()}
    assert got == expected


def test_suffix_levels_find_repeats_over_batches():
    pick = np.random.default_rng(1)
    batches = [pick.integers(0, 3000, size, dtype=np.uint64) for size in (500, 10, 900, 3, 3, 40, 700)]
    levels = passages.SuffixLevels()
    for batch in batches:
        levels.add(batch)
    every = np.concatenate(batches)
    kinds, counts = np.unique(every, return_counts=True)
    assert (levels.repeated == (counts[np.searchsorted(kinds, every)] > 1)).all()
    assert len(levels.levels) < 5


def test_bpe_round_trip_equals_the_public_library():
    from tokenizers import Tokenizer

    path = jobs.tokenizer_path()
    own, public = bpe.load_vocabulary(path), Tokenizer.from_file(path)
    pick = random.Random(2)
    parts = ["a", "Word", " ", "  ", "\n", "\t", "'s", "é", "日本", "12", "<|endoftext|>", "!?", "\x1c", "😀"]
    for text in ["", words(5, 500), *("".join(pick.choices(parts, k=12)) for _ in range(2000))]:
        ids = public.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(np.array(ids, np.int32)) == public.decode(ids, skip_special_tokens=False)


def test_secrets_of_each_kind():
    # Credentials made up for the test.
    key = "q8Zt3LxP0sVbN5mRk7Wf"
    text = f"é API_KEY = 'abcdef' token: abc AKIA{'X7' * 9} {'0a' * 12} auth header {key} key default_user_name_v2"
    found = [(credentials.KINDS[k], text[a:b]) for a, b, k in credentials.secret_spans(text)]
    assert found == [("assign", "API_KEY = 'abcdef"), ("access", "AKIA" + "X7" * 9), ("hex", "0a" * 12),
                     ("novel", key)]
    # Sensitive words by the thousand must not make the scan start over at each.
    many = "the token " * 50_000
    assert credentials.secret_spans(many + key) == [(len(many), len(many) + len(key), 3)]


def test_secrets_without_a_digit_are_found():
    # A credential made up for the test.
    key = "qZvtLxPwsVbNjmRkXWfH"
    text = f"Send the auth header {key} with each request, key customer_account_settings"
    assert [text[a:b] for a, b, _ in credentials.secret_spans(text)] == [key]


def test_secrets_in_a_list_do_not_hide_each_other():
    # Credentials made up for the test.
    pick = random.Random(1)
    keys = ["".join(pick.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=20)) for _ in range(20)]
    text = "\n".join(f"aws_secret_access_key = {key}" for key in keys)
    assert [text[a:b] for a, b, _ in credentials.secret_spans(text)] == keys


def test_code_names_are_not_secrets():
    # Every long string of some library sources; the few random ones in them are keys of examples.
    files = sorted(glob.glob(os.path.join(os.path.dirname(os.__file__), "*.py")))[::3]
    names, found = set(), set()
    for path in files:
        with open(path, encoding="utf-8", errors="replace") as f:
            text = f.read()
        names |= set(credentials.CANDIDATE.findall(text))
        found |= {text[a:b] for a, b, k in credentials.secret_spans(text) if k == 3}
    assert len(names) > 2000 and len(found) < 0.01 * len(names), found


def test_base_kinds_equal_plain_patterns():
    # Credentials made up for the test, glued together at random.
    pick = random.Random(4)
    parts = ["password", "Secret", "apikey", "API_KEY", "token", "'", '"', " ", "=", ":", "x9Y", "abcdef12", "AKIA", "Q7" * 9,
             "0af3" * 7, "é", "\n", ".", "-"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=14))
        expected = []
        for kind, pattern, group, least in ((0, r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", 1, 6),
                                            (1, "AKIA[A-Z0-9]+", 0, 20), (2, "[0-9a-f]+", 0, 24)):
            flags = re.ASCII | (re.IGNORECASE if kind == 0 else 0)
            expected += [(*m.span(), kind) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
        assert [s for s in credentials.secret_spans(text) if s[2] < 3] == sorted(expected, key=lambda s: (s[0], s[2])), text


def test_edited_test_items_are_found(spark):
    item = words(70, 40).split()
    edited = item[:9] + ["changed"] + item[10:20] + item[22:30] + ["new", "words"] + item[30:]
    docs = spark.createDataFrame([(1, words(71, 300) + " " + " ".join(edited) + " " + words(72, 50)),
                                  (2, words(73, 400)), (3, " ".join(item[:12]))], DOC)
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, words(74, 30))], "item_id long, text string")
    got = {r.doc_id: (r.item_ids, r.scores) for r in decontamination.find_test_items(docs, benchmark).collect()}
    assert got[1][0] == [9] and 0.7 < got[1][1][0] < 1
    assert got[2] == got[3] == ([], [])


def test_long_items_copied_in_part_are_found(spark):
    item = words(80, 450).split()
    docs = spark.createDataFrame([(1, words(81, 300) + " " + " ".join(item[100:300]) + " " + words(82, 90)),
                                  (2, " ".join(item[-50:])), (3, " ".join(item[:40]) + " " + words(83, 200))], DOC)
    benchmark = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: (r.item_ids, r.scores) for r in decontamination.find_test_items(docs, benchmark).collect()}
    assert [got[i][0] for i in (1, 2, 3)] == [[9], [9], []]
    assert got[1][1][0] == pytest.approx(200 / 450, abs=0.02)


def test_items_without_spaces_and_short_items_are_found(spark):
    # Made up for the test.
    clauses = "駅前の店で赤い傘を買った、雨はまだ降らない、明日は山へ行く"
    docs = spark.createDataFrame([(1, "昨日は忙しかったが" + clauses + "と友人は言った。" + words(1, 50)),
                                  (2, "赤い花を見た。" + words(2, 50)), (3, words(3, 80) + " Quartz, pelican " + words(4, 80)),
                                  (4, "quartz " + words(5, 80) + " pelican"), (5, "雨はまだ降らないので")], DOC)
    benchmark = spark.createDataFrame([(1, clauses), (2, "quartz pelican"), (3, "雨はまだ降らない"), (4, "quartz")],
                                      "item_id long, text string")
    got = {r.doc_id: r.item_ids for r in decontamination.find_test_items(docs, benchmark).collect()}
    assert got == {1: [1, 3], 2: [], 3: [2], 4: [], 5: [3]}


def test_seeds_miss_nothing_that_alignment_of_all_pairs_finds(spark):
    pick = random.Random(8)

    def edited(item, share):
        out = []
        for word in item.split():
            roll = pick.random()
            out += [] if roll < share / 3 else [word + "x"] if roll < share * 2 / 3 else [word, "new"] if roll < share else [word]
        return " ".join(out)

    items = [words(200 + i, 8 + 3 * i) for i in range(15)]
    texts = [words(300 + i, 150) + " " + edited(items[i % 15], i % 4 * 0.1) + " " + words(400 + i, 100) for i in range(60)]
    texts += [words(500 + i, 300) for i in range(20)]
    got = decontamination.find_test_items(spark.createDataFrame(list(enumerate(texts)), DOC), spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string")).collect()
    numbers = {}
    whole = [np.array([numbers.setdefault(w, len(numbers)) for w in t.split()]) for t in items + texts]
    for r in got:
        scores = decontamination.align(whole[:15], [whole[15 + r.doc_id]] * 15)
        assert r.item_ids == np.flatnonzero(scores >= 0.5).tolist()
        assert r.scores == pytest.approx(scores[r.item_ids].tolist())


def test_alignment_equals_the_textbook_recurrence():
    pick = np.random.default_rng(3)
    items = [pick.integers(0, 6, n) for n in (3, 8, 15, 8)]
    cuts = [pick.integers(0, 6, n) for n in (10, 4, 30, 1)]
    for item, cut, share in zip(items, cuts, decontamination.align(items, cuts)):
        table = np.zeros((len(item) + 1, len(cut) + 1), int)
        for i, a in enumerate(item, 1):
            for j, b in enumerate(cut, 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (2 if a == b else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert share == table.max() / (2 * len(item))


def test_nearest_vectors_reach_the_recall(spark):
    pick = np.random.default_rng(4)
    x = pick.standard_normal((1500, 24)).astype(np.float32)
    x[100:140] = x[100]  # equal vectors: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2050, [0.0] * 24), (2100, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        scores = unit @ unit[q]
        scores[q] = -2
        best = np.lexsort((np.arange(1500), -scores.round(9)))[:5]
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
        assert len(got) == 5
        hits += len({*got} & {*best.tolist()})
    assert hits >= 0.9 * 5 * 30
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 100), key=lambda r: r["rank"])] == [
        101, 102, 103, 104, 105]
    assert {r.query_id for r in found} == set(range(0, 1500, 50))


def test_every_query_gets_its_neighbours(spark):
    # Fifteen clusters of 100 vectors and, far off, one of 3 with a query in it.
    pick = np.random.default_rng(7)
    centres = 10 * pick.standard_normal((16, 12))
    x = np.concatenate([centres[:15].repeat(100, axis=0), centres[15:].repeat(3, axis=0)]) + 0.05 * pick.standard_normal((1503, 12))
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows + rows[:2], "vec_id long, embedding array<double>, query string, rank int")
    for some, count in ((table, 1503), (table.where("vec_id >= 1499"), 4), (table.where("vec_id = 1500"), 1), (table.limit(0), 0)):
        found = vector_search.nearest_vectors(some, F.col("vec_id") % 50 == 0).collect()
        got = {}
        for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
            got.setdefault(r.query_id, []).append(r.vec_id)
        assert all(len(ids) == len({*ids} - {q}) == min(5, count - 1) for q, ids in got.items())
        assert len(got) == (31 if count == 1503 else int(count == 4))
        if count > 1:
            assert {*got[1500][:2]} == {1501, 1502}


def test_classifiers_on_held_out_rows(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{path}/labels.parquet")
    good = (jobs.document_quality(spark, path).where("held_out").join(labels, "doc_id")
            .where("quality is not null").select((F.col("predicted") == F.col("quality")).cast("int").alias("hit")))
    assert good.agg(F.avg("hit")).first()[0] > 0.85
    # Made up for the test: one telling word among ordinary ones.
    docs = [(i, words(i, 60) + (" vile" if i % 5 == 0 else "")) for i in range(1000)]
    table = spark.createDataFrame(docs, DOC)
    marks = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(800)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, marks)
    scored = toxicity.score_toxicity(table.where("doc_id >= 800"), model).collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 5 == 0) for r in scored]) > 0.95
    few = toxicity.fit_toxicity(table, marks, size=200_000)
    assert 0 < len(few.places) < len(model.places)
    assert len(toxicity.fit_toxicity(table, marks, size=10).places) == 0


def test_token_digests(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    for r in jobs.token_digests(spark, path).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_flat_trees_equal_walking_node_by_node():
    pick = np.random.default_rng(2)
    x = pick.standard_normal((400, 5)).round(1)
    model = quality.BoostedTrees(rounds=12, depth=3).fit(x, (x[:, 0] * x[:, 1] > 0.2).astype(float))
    x[:9] = [[0.0] * 5, *([v] * 5 for v in (1e9, -1e9, np.inf, -np.inf)), *x[20:24]]
    for row, score in zip(x, model.score(x)):
        total = model.base
        for features, cuts, leaves in zip(model.features, model.cuts, model.leaves):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > cuts[node] else 1)
            total += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + math.exp(-total)))

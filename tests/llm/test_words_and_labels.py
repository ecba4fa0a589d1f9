"""Toxicity, resampling and spelling variants against brute-force versions.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reelbook.llm import resampling, toxicity, variants

ODD = [None, "", " \n ", "one", "Zwei  wörter,", "x" * 3000, "a-b a b a b", "É é É", "the end " * 2000]


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _prose(rng, words, size):
    return " ".join(rng.choice(words) for _ in range(size))


def test_checksums_of_many_ranges():
    data = np.frombuffer(random.Random(1).randbytes(3000), np.uint8)
    start = np.arange(2900)
    end = start + start % 90
    expected = [xxhash.xxh64_intdigest(data[a:b].tobytes()) for a, b in zip(start, end)]
    assert resampling.xxhash64(data, start, end).tolist() == expected
    assert resampling.crc32(data, start, end).tolist() == [crc32(data[a:b].tobytes()) for a, b in zip(start, end)]


def test_equal_runs_share_a_slot():
    held = b"abc abd abc abc ab" + b"longer than eight longer than eight"
    start = np.array([0, 4, 8, 12, 16, 18, 36])
    end = np.array([3, 7, 11, 15, 18, 35, 53])
    slots, table = resampling.intern_runs(np.frombuffer(held, np.uint8), start, end)
    groups = {}
    for slot, a, b in zip(slots.tolist(), start, end):
        groups.setdefault(slot, set()).add(held[a:b])
    assert len(groups) == 4 and all(len(g) == 1 for g in groups.values())
    assert (table >= 0).sum() == 4


def test_resampling_matches_brute_force(spark):
    rng = random.Random(3)
    common, special = ["the", "of", "und", "größe", "7", "long" * 9], ["query", "answer", "of"]
    texts = ODD + [_prose(rng, common if k % 3 else common + special, rng.randint(1, 60)) for k in range(120)]
    target = ["Query answer of", "answer, of the query", None]

    def runs(text):
        w = _words(text)
        return w + [f"{a} {b}" for a, b in zip(w, w[1:])]

    def buckets(all_texts):
        return Counter(crc32(r.encode()) % 10000 for t in all_texts for r in runs(t))

    s, t = buckets(texts), buckets(target)
    S, T = sum(s.values()), sum(t.values())
    expected, able = {}, []
    for i, text in enumerate(texts):
        gains = [math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
                 for b in (crc32(r.encode()) % 10000 for r in runs(text))]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(gains), weight, score, None]
        if len(_words(text)) >= 20:
            able.append(i)
    for rank, i in enumerate(sorted(able, key=lambda i: (-expected[i][2], i))[:25 * len(able) // 100], 1):
        expected[i][3] = rank
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, score int")
    got = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == expected


def test_resampling_of_empty_tables_and_rows_without_id(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    rows = spark.createDataFrame([(None, "a " * 50), (1, "b " * 50), (1, "b " * 50)] + [(i, "c " * 30) for i in range(2, 9)], none.schema)
    got = resampling.resample(rows, none).collect()
    assert len(got) == 10 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert all(r["rank"] is None for r in got if r.doc_id is None)


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("letters, most", [("ab", 2), ("abcé", 4), ("abcdefghij", 16)])
def test_near_words_match_brute_force(spark, letters, most):
    rng = random.Random(len(letters))
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(6, 9))) for _ in range(500)}
    words |= {w[:i] + w[i + 1:] for w in list(words)[:60] if len(w) > 6 for i in (0, 3, len(w) - 1)}
    rows = spark.createDataFrame([(w, 5) for w in sorted(words)], "word string, n long")
    got = Counter((r.word, r.near) for r in variants.near_words(rows, most).collect())
    assert got == Counter((a, b) for a in words for b in words if _one_edit(a, b))


def test_forms_lead_to_roots(spark):
    counts = {"reading": 5000, "reeding": 600, "reeking": 40, "seeking": 5, "reaxing": 5000, "planet": 5, "planets": 24, "single": 9}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in variants.group_variants(rows).collect()}
    assert got == {
        "reading": (None, "reading", 2, None), "reaxing": (None, "reaxing", 1, None), "reeding": ("reading", "reading", 2, 5000),
        "reeking": ("reeding", "reading", 2, 600), "seeking": ("reeking", "reading", 1, 40),
        "planet": (None, "planet", 1, None), "planets": (None, "planets", 1, None), "single": (None, "single", 0, None)}
    assert variants.group_variants(rows.limit(0)).count() == 0


def test_words_are_whole_and_counted_over_all_texts(spark):
    texts = ["Straße Reading READING", "reading,reading-ñandúes", None, "", "ÉCOLES écoles éCOLES", "readingŒ short", "éCoLeS " * 3]
    got = variants.count_words(spark.createDataFrame([(x,) for x in texts], "text string"), least=1).collect()
    expected = Counter(m for x in texts for m in re.findall("[a-zÀ-ÿ]{6,}", (x or "").encode().lower().decode()))
    assert {r.word: r.n for r in got} == expected and expected["écoles"] == 5


def _labelled(rng, size):
    plain, insults = [f"word{k}" for k in range(300)], ["blorg", "snerk", "fumple"]
    for i in range(size):
        toxic = int(rng.random() < 0.2)
        words = [rng.choice(plain) for _ in range(60)] + [rng.choice(insults) for _ in range(3)] * toxic
        rng.shuffle(words)
        yield i, " ".join(words), toxic


def test_toxic_texts_are_found_among_unseen_ones(spark):
    rows = list(_labelled(random.Random(5), 600))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_examples(df.where("doc_id < 400"), df.select("doc_id", "toxic"))
    got = toxicity.score_texts(df.where("doc_id >= 400"), model).collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in got)
    assert all(len(r.evidence) == 3 for r in got if r.toxic)
    odd = toxicity.score_texts(spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string"), model).collect()
    assert len(odd) == len(ODD) and {r.score for r in odd} == {model.without_terms}


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(2)
    terms, count = 40, 900
    numbers = [np.sort(rng.choice(terms, rng.integers(1, 6), replace=False)) for _ in range(count)]
    weights = [w / np.linalg.norm(w) for w in (rng.integers(1, 4, len(x)).astype(float) for x in numbers)]
    none = np.zeros(0)
    model = toxicity.Examples(np.arange(terms).astype(np.uint64), np.ones(terms), np.arange(count), np.zeros(count), none, none, none, none,
                              0.0, none, none)
    toxicity._index(model, numbers, weights)
    dense = np.zeros((count, terms))
    for i, (a, b) in enumerate(zip(numbers, weights)):
        dense[i, a] = b
    for i in range(0, count, 7):
        cosines = np.round(dense @ dense[i] / toxicity.STEP) * toxicity.STEP
        cosines[i] = -1
        order = [k for k in np.lexsort((np.arange(count), -cosines))[:toxicity.VOTERS] if cosines[k] > 0]
        assert model.nearest(numbers[i], weights[i], but=i)[0].tolist() == order


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None), (None, "b")], "doc_id long, text string")
    for labels in ([], [(1, None)], [(1, 0), (2, 1), (7, 1)]):
        model = toxicity.learn_examples(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r.score for r in toxicity.score_texts(docs, model).collect()] == [0.0] * 3


def test_calibration_rises():
    votes, shares = toxicity._rising(np.array([0.1, 0.2, 0.3, 0.4, 0.4]), np.array([0, 1, 0, 1, 1]))
    assert np.all(np.diff(votes) > 0) and np.all(np.diff(shares) >= 0) and shares[0] == 0 and shares[-1] == 1
    assert pa.array(shares).null_count == 0

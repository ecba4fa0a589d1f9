"""Archives, mixing, placement and the secret scan."""

import hashlib
import io
import struct
import time

import pytest
from pyspark.sql import functions as F

from reelbook.llm import mixing, secrets, sharding, warc
from reelbook.session import work_path


def test_archives_give_back_every_page(spark):
    long = "<p>" + "ä page " * 400
    rows = [(1, "http://a/\n1", long), (2, "http://a/2", long), (2, "http://a/2", long), (3, None, "short"), (4, "http://a/4", "short"),
            (5, "x", None), (None, "http://a/5", long), (6, "http://b", "")]
    rows += [(100 + i, f"http://c/{i}", f"<html><title>{i}</title><body class='page'>text {i}</body></html>" * 9) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_pages(pages, work_path(spark, "archive"))
    assert manifest.agg(F.sum("records")).first()[0] == len(rows)
    back = warc.read_pages(manifest).collect()
    plain = lambda t: ((t or "").encode())
    expected = sorted((str(i), len(plain(t)), hashlib.sha1(plain(t)).hexdigest()) for i, _, t in rows)
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in back) == expected
    copies = sorted((str(r.page_id), r.record_type, r.refers_to) for r in back if r.payload_bytes == len(long.encode()))
    assert copies == [("1", "revisit", 2), ("2", "response", None), ("2", "revisit", 2), ("None", "revisit", 2)]
    assert all(r.record_type == "response" for r in back if r.payload_bytes < 1000)


def test_archive_begins_with_its_dictionary():
    records = [warc.build_record(i, "http://a", b"<html>same frame around " + str(i).encode() * 30, "00" * 20, "2024-01-01T00:00:00Z")
               for i in range(500)]
    out = io.BytesIO()
    warc.write_archive(iter(records), out)
    data = out.getvalue()
    assert int.from_bytes(data[:4], "little") == warc.DICTIONARY_FRAME
    assert len(data) < sum(map(len, records)) / 3
    assert [int(h["page-id"]) for h, _ in warc.read_archive(io.BytesIO(data))] == list(range(500))


@pytest.mark.parametrize("sizes", [[3_000_000, 10], [300_000] * 4])
def test_archive_of_large_pages_has_a_dictionary(sizes):
    records = [warc.build_record(i, None, b" ".join(b"<p>%d</p>" % (k * i) for k in range(1, n // 12)), "00" * 20, "2020-01-01T00:00:00Z")
               for i, n in enumerate(sizes, 1)]
    out = io.BytesIO()
    warc.write_archive(iter(records), out)
    assert struct.unpack("<I", out.getvalue()[:4])[0] == warc.DICTIONARY_FRAME
    out.seek(0)
    assert [len(block) for _, block in warc.read_archive(out)] == [int(r.split(b"Content-Length: ")[1].split(b"\r\n")[0]) for r in records]


def test_mix_keeps_weights_and_limit(spark):
    sizes = {"big": 900, "mid": 90, "small": 30, None: 9}
    rows = [(n * 10_000 + i, s, 50 + i % 100) for n, (s, count) in enumerate(sizes.items()) for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long")
    mix = mixing.mix_sources(docs, max_epochs=3.0, block_tokens=1500)
    by = {r.source: r for r in mix.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"), F.first("weight").alias("weight"), F.countDistinct("doc_id").alias("docs"),
        F.max("epoch").alias("epochs")).collect()}
    assert {s: r.docs for s, r in by.items()} == sizes
    total = sum(r.tokens for r in by.values())
    assert all(abs(r.tokens / total - r.weight) < 0.01 for r in by.values())
    assert max(r.epochs for r in by.values()) == 2
    times = mix.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    assert times == 3
    half = mixing.mix_sources(docs, max_epochs=None, entropy=0.9, budget=20_000, block_tokens=1500)
    assert half.agg(F.sum("n_tokens")).first()[0] == pytest.approx(20_000, rel=0.03)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_exponent_meets_the_entropy(spark):
    import math
    shares = spark.createDataFrame([("a", 900, 0.9), ("b", 90, 0.09), ("c", 10, 0.01)], "source string, total long, share double")
    a = mixing.solve_exponent(shares, max_epochs=None, entropy=0.8)
    w = [p ** a for p in (0.9, 0.09, 0.01)]
    w = [x / sum(w) for x in w]
    assert -sum(x * math.log(x) for x in w) / math.log(3) == pytest.approx(0.8, abs=1e-6)


def test_shards_are_even_and_stable():
    names = sharding.shard_names(20)
    before, after = sharding.fill_table(names, 5003), sharding.fill_table(names[:-1], 5003)
    counts = [int((before == i).sum()) for i in range(20)]
    assert max(counts) - min(counts) <= 1
    stayed = before != 19
    assert (before[stayed] == after[stayed]).mean() > 0.8
    with pytest.raises(ValueError):
        sharding.fill_table(names, 5000)


def test_placement_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "b", "x"), (None, "a", "x"), (None, None, "x")], "doc_id long, text string, shard string")
    rows = sharding.place(docs, ["p", "q", "r"], 101).collect()
    assert len(rows) == 4 and {r.shard for r in rows} <= {"p", "q", "r"}
    assert len({r.shard for r in rows if r.doc_id == 1}) == 1


def test_secrets_on_held_out_findings(spark):
    """Everything that looks like a credential here is made up from digests of numbers."""
    def row(i):
        value = hashlib.sha1(str(i).encode()).hexdigest()
        shapes = [(f'set token = "{value}" here', True), (f"the api_key={value[:32]}Zq8 of it", True), (f"see commit {value} of it", False),
                  (f"open /usr/lib/{value}/index.html now", False), (f"sha1 checksum {value} ok", False)]
        return (i, *shapes[i % 5])

    rows = spark.createDataFrame([row(i) for i in range(600)], "doc_id long, text string, is_secret boolean")
    model = secrets.fit_forest(rows.where("doc_id < 400"))
    held = rows.where("doc_id >= 400").withColumnRenamed("is_secret", "truth")
    found = secrets.find_secrets(held, model).join(held, "doc_id")
    assert found.count() == 200
    assert found.where("is_secret = truth").count() >= 190
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " x"), (4, "no digits in averyveryverylongword")], "doc_id long, text string")
    assert secrets.find_secrets(odd, model).count() == 0


def test_announced_values_are_candidates(spark):
    """All passwords here are made up for the test."""
    run = "0123456789abcdef0123"
    texts = [
        ("password=hunter2x", [(0, "hunter2x")]), (" my password: p@ss!word, ok", [(2, "p@ss!word")]),
        ("the Password is swordfish.", [(3, "swordfish")]), ('{"db_password":"a b!c","token":"x"}', [(0, "a b!c"), (1, "x")]),
        ("user=me&pwd=q&token=r7&z=1", [(0, "q"), (0, "r7")]), ("password:\ntoken: abc", [(1, "token"), (2, "abc")]),
        (f'key = "{run}" {run}', [(2, run), (3, run)]), (f"secret a!{run}", [(1, f"a!{run}"), (1, run)]), ("nothing here", []),
        ('password = "" now', []), ("<password>x1</password>", [(0, "x1")]),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    found = {i: [] for i in range(len(texts))}
    for r in secrets.find_candidates(docs, "doc_id").collect():
        found[r.doc_id].append((r.word, r.secret_sha256))
    for i, (text, values) in enumerate(texts):
        assert sorted(found[i]) == sorted((w, hashlib.sha256(v.encode()).hexdigest()) for w, v in values), text


@pytest.mark.parametrize("text, most", [
    ("key" * 100_000, 0), ("key" + "." * 300_000, 0), ("key " + "." * 300_000, 1), ("key=" * 20_000, 20_000), ("key=" + "a." * 100_000, 1),
    ("token: x " * 20_000, 20_000), ("key " + ".)" * 100_000 + "x", 1)])
def test_time_of_the_secret_scan_grows_with_the_text(spark, text, most):
    """The texts are made up: each once took time with the square of its length."""
    began = time.monotonic()
    found = secrets.find_candidates(spark.createDataFrame([(1, text)], "doc_id long, text string"), "doc_id").count()
    assert found <= most and time.monotonic() - began < 40


def test_dictionary_of_frequent_words(spark):
    """The values are made up for the test."""
    texts = ["Meadow brook, MEADOW über übergang the the"] * 6 + ["sesame", None, "", "1 2 3"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = secrets.common_words(docs)
    assert words == ["meadow"]
    assert secrets.common_words(docs, times=6) == ["brook", "meadow"]
    assert secrets.common_words(docs.limit(0)) == []
    found = secrets.find_candidates(spark.createDataFrame([
        (1, "password: Meadow-meadows"), (2, "password: sesame"), (3, "password: meadowlands")], "doc_id long, text string"),
        "doc_id", dictionary=[*words, "meadowland", "meadows"])
    assert {r.doc_id: round(r.dictionary * r.length) for r in found.collect()} == {1: 13, 2: 0, 3: 10}
    plain = secrets.find_candidates(docs.selectExpr("1L AS doc_id", "'key: sesame' AS text").limit(1), "doc_id", dictionary=[])
    assert [r.dictionary for r in plain.collect()] == [0.0]


def test_secret_scan_without_labelled_findings(spark):
    docs = spark.createDataFrame([(1, "password=made-up")], "doc_id long, text string")
    model = secrets.fit_forest(docs.selectExpr("text", "true AS is_secret").limit(0))
    assert [(r.score, r.is_secret) for r in secrets.find_secrets(docs, model).collect()] == [(1.0, True)]

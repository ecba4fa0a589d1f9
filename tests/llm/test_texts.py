"""Operators on whole texts against plain versions of what they promise."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelbook.llm import decontaminate, jaccard_join, licenses, quality, substrings, token_counts
from tests.llm.conftest import ODD_TEXTS, words_of

ALNUM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_quality_measures_match_a_plain_count(odd_docs):
    for row in quality.quality_report(odd_docs).collect():
        if row.doc_id is None:
            continue
        text = ODD_TEXTS[row.doc_id] or ""
        words = words_of(text)
        runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words_of(x)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_repeat_words == len(repeated)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_limits_follow_the_group(spark):
    """A source of mark-up keeps texts that would stand out elsewhere; its own junk still goes."""
    def text(i, marks):
        return " ".join(f"word{i}x{k}" + "#" * (k % 10 < marks) for k in range(60))

    rows = [(i, text(i, 0), "en", "prose") for i in range(300)] + [(1000 + i, text(i, 9), "en", "code") for i in range(300)]
    rows += [(5000, text(7, 9), "en", "prose"), (5001, text(8, 0).replace(" ", "#### "), "en", "code")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    gone = {r.doc_id for r in quality.quality_report(docs).where("not kept").collect()}
    assert gone == {5000, 5001}
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == 600


@pytest.mark.parametrize("size", [50, 150, 300])
def test_unusual_sources_keep_their_texts_at_any_size(spark, size):
    def text(i, mark):
        return " ".join(f"word{i}x{k}" + mark * (k % 10 < 9) for k in range(60))

    rows = [(i, text(i, ""), "en", "prose") for i in range(300)] + [(1000 + i, text(i, "#"), "en", "code") for i in range(size)]
    rows += [(5000, text(7, "#"), "en", "prose"), (5001, text(8, "####"), "en", "code")]
    # A text that is a source of its own is judged by its language.
    rows += [(2000 + i, text(i, ""), "fr", "prose") for i in range(100)] + [(5002, text(9, "#"), "fr", "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.quality_report(docs).where("not kept").collect()} == {5000, 5001, 5002}


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert quality.quality_report(none).count() == 0
    assert jaccard_join.near_duplicate_groups(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.keep_clean(odd_docs, bench).count() == odd_docs.count()


def test_removed_passages_match_a_plain_search(odd_docs):
    seen, expected = set(), {}
    for i, text in enumerate(ODD_TEXTS):
        words, gone = words_of(text), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone.update(range(k, k + 20)) if window in seen else seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substrings.remove_repeats(odd_docs).collect()}
    assert {k: v for k, v in found.items() if k is not None} == expected
    assert expected[10][1] == 60


def test_groups_match_all_pairs(spark, odd_docs):
    """Near copies in a group too large for pairs, with some that are only near to a part of it."""
    base = [f"b{i}" for i in range(120)]
    rows = []
    for i in range(60):
        own = list(base)
        for k in range(i % 8):
            own[(i * 13 + k * 17) % 120] = f"own{i}x{k}"
        rows.append((100 + i, " ".join(own)))
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        words = words_of(r.text, lower=True)
        sets[r.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = jaccard_join.near_duplicate_groups(docs).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = {r.doc_id for r in jaccard_join.keep_one(docs).collect()}
    assert kept == {None, *group.values()}


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_words_match_a_plain_search(spark, odd_docs, block_bytes):
    items = [(1, "W5 w6, w7 w8 w9 w10 w11 w12 w13 w14 w15"), (2, "a b c"), (10, "a b c"), (3, "ü"), (4, None), (5, ""),
             (6, "w1 w2 w3 w4 w5 w6 w7 w8 w9 never")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    marked = decontaminate.mark_passages(odd_docs, bench, block_bytes=block_bytes).collect()
    for row in marked:
        if row.doc_id is None:
            continue
        words, hit, found = words_of(ODD_TEXTS[row.doc_id], ALNUM, True), set(), set()
        for item, text in items:
            own = words_of(text, ALNUM, True)
            size = min(10, len(own))
            for window in {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ():
                for k in range(len(words) - size + 1):
                    if tuple(words[k:k + size]) == window:
                        hit.update(range(k, k + size))
                        found.add(str(item))
        assert (row.n_words, row.hit_words, row.found_items) == (len(words), sorted(hit), sorted(found)), row.doc_id


def test_license_phrases_and_notices(spark):
    texts = [
        None, "", "nothing here", "Released under the MIT License. Again under the mit license",
        "This work is licensed under the GNU General Public License, version 3.", "GNU Affero General Public License, version 3",
        "Apache License, Version 2.0", "CC BY-NC 4.0 cc by nc cc by", "x " * 5000 + "under the MIT license",
        "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction", "under the mit"]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string")
    rows = licenses.scan_licenses(docs).collect()
    assert len(rows) == len(texts) + 1
    found = defaultdict(list)
    for r in rows:
        found[r.doc_id].append(r)
        words, places = words_of(texts[r.doc_id], ALNUM, True), []
        for _, phrase in licenses.PHRASES:
            size = len(phrase.split())
            places += [i for i in range(len(words)) if words[i:i + size] == phrase.split()]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places), max(places)) if places else (None, None))
        assert 0 <= r.score <= 1
    assert found[3][0] == found[3][1]
    labels = {i: r[0].labels for i, r in found.items()}
    assert labels == {0: "", 1: "", 2: "", 3: "mit", 4: "gpl-3", 5: "agpl-3", 6: "apache-2", 7: "cc-by-nc", 8: "mit", 9: "mit", 10: ""}


def test_repetitive_prose_has_no_license(spark):
    texts = ["free of charge " * 30, "the public domain " * 12, "in source and binary forms with or without " * 9,
             "permission is hereby granted " * 3 + "free of charge to any person " * 3]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.labels == "" and r.score < licenses.COVERED for r in rows)


def test_versions_of_licenses_are_told_apart(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = [
        (header.format("General Public License", "2"), "gpl-2"), (header.format("General Public License", "3"), "gpl-3"),
        (header.format("General Public License", "1"), ""), (header.format("General Public License", "2 or version 3"), "gpl-2,gpl-3"),
        (header.format("Lesser General Public License", "2.1"), "lgpl-2.1"), (header.format("Lesser General Public License", "3"), "lgpl-3"),
        (header.format("Library General Public License", "2"), ""), (header.format("Affero General Public License", "3"), "agpl-3"),
        ("GNU Lesser General Public License, version 2.1", "lgpl-2.1"), ("GNU General Public License v3.0", "gpl-3"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1", ""),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0", "mpl-2"),
    ] + [(text, label) for label, text, *_ in licenses.NOTICES]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert [(t, found[i]) for i, (t, _) in enumerate(texts)] == texts


def test_tokens_of_sections_add_up(spark, odd_docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = token_counts.read_ranks()
    encoder = token_counts.Encoder(ranks)
    for rule in token_counts.RULES:
        rows = token_counts.count_tokens(odd_docs.where("doc_id is not null"), ranks, rule).groupBy("doc_id").agg(
            F.sum("n_tokens").alias("tokens"), F.sum("n_bytes").alias("size")).collect()
        assert len(rows) == len(ODD_TEXTS)
        for r in rows:
            text = ODD_TEXTS[r.doc_id] or ""
            assert r.size == len(text.encode())
            assert r.tokens == pytest.approx(len(encoder.encoding.encode_ordinary(text)))
    fields = token_counts.count_tokens(spark.createDataFrame([(1, "a b", None, "c")], "doc_id long, t string, u string, v string"),
                                       ranks, fields=["t", "u", "v"]).orderBy("section").collect()
    assert [r.n_bytes for r in fields] == [4, 1, 1]


def test_long_white_space_gives_the_tokens_of_the_pattern():
    encoder = token_counts.Encoder(token_counts.read_ranks())
    for text in ("a b" + " " * 60_000 + "c d", " \n" * 40_000 + "x", "x\u3000" + "\n" * 70_000, " " * 50_000, "é" + " " * 50_001 + "\x1cé"):
        assert encoder.sizes(text).tolist() == encoder.length[encoder.encoding.encode_to_numpy(text)].tolist()
    huge = "word" + " " * 2_000_000 + "word"
    assert encoder.sizes(huge).sum() == len(huge)


def test_boundary_rules():
    import numpy as np
    sizes, ends = np.array([2, 4, 1]), np.array([3, 7])
    assert token_counts.allocate(sizes, ends, "first")[0].tolist() == [2, 1]
    assert token_counts.allocate(sizes, ends, "most")[0].tolist() == [1, 2]
    assert token_counts.allocate(sizes, ends, "split")[0].tolist() == [1.25, 1.75]

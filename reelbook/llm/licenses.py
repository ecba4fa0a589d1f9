"""License notices in texts, found by diagonal voting with DataFrame operations only.

Every run of three words of every text is joined with the places of that run in
the known notices.  A match at word p of a text and word q of a notice votes for
the diagonal p - q, the word at which the notice would begin.  A notice that
stands there word for word collects a vote for each of its runs.  Diagonals a
few words apart come from one copy with words added or left out, so they are
merged before the span is verified by the share of the notice's different runs that it holds.  As
notices of one family differ in a word or two, the span must also hold the words that
name the license and its version.

Runs are matched in the task that reads the text; only votes are shuffled.

A null or empty text has no words, no labels and score 0.  Rows with equal id and
text give equal results, one for each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 3
#: Most words that a copy of a notice may have gained or lost: its diagonals lie within as many words.
SHIFT = 8
#: Share of a notice's different runs that a span must hold.
COVERED = 0.8

#: Phrases that name a license; each place where one stands word for word is counted.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

_GNU = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"

#: Notices that licenses ask to be put on works, and common short forms of them.  The words after a notice tell it from
#: those of other licenses and versions: each must stand in the text, together with a neighbour of the notice.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                 "in compliance with the License", "version 2"),
    ("gpl-3", "GNU General Public License, version 3", "gnu general", "version 3"),
    ("gpl-3", "GNU General Public License v3", "gnu general", "v3"),
    ("gpl-3", _GNU.format("General Public License", "3"), "gnu general", "version 3"),
    ("gpl-2", "GNU General Public License, version 2", "gnu general", "version 2"),
    ("gpl-2", "GNU General Public License v2", "gnu general", "v2"),
    ("gpl-2", _GNU.format("General Public License", "2"), "gnu general", "version 2"),
    ("lgpl-3", "GNU Lesser General Public License, version 3", "lesser", "version 3"),
    ("lgpl-3", "GNU Lesser General Public License v3", "lesser", "v3"),
    ("lgpl-3", _GNU.format("Lesser General Public License", "3"), "lesser", "version 3"),
    ("lgpl-2.1", "GNU Lesser General Public License, version 2.1", "lesser", "2 1"),
    ("lgpl-2.1", "GNU Lesser General Public License v2.1", "lesser", "v2 1"),
    ("lgpl-2.1", _GNU.format("Lesser General Public License", "2.1"), "lesser", "2 1"),
    ("agpl-3", "GNU Affero General Public License, version 3", "affero", "version 3"),
    ("agpl-3", "GNU Affero General Public License v3", "affero", "v3"),
    ("agpl-3", _GNU.format("Affero General Public License", "3"), "affero", "version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "v 2"),
    ("mpl-2", "Mozilla Public License, version 2.0", "version 2"),
    ("cc-by-4", "Creative Commons Attribution 4.0 International License", "4 0"),
    ("cc-by-sa-4", "Creative Commons Attribution-ShareAlike 4.0 International License", "sharealike", "4 0"),
    ("cc-by-nc-4", "Creative Commons Attribution-NonCommercial 4.0 International License", "noncommercial", "4 0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Anything but digits, letters a-z and characters beyond ASCII.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.filter(F.split(lowered, _SEPARATORS), lambda w: w != "")


def _runs(words: Column) -> Column:
    """Hashes of the runs of three words, by place."""
    places = F.sequence(F.lit(0), F.size(words) - RUN)
    return F.when(F.size(words) >= RUN, F.transform(
        places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN)]))).otherwise(
        F.array().cast("array<long>"))


def known_runs(spark, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Each run of three words of every phrase and notice, with its place there.

    The bits of ``telling`` stand for the words that a notice must hold: in a run
    those that it holds, in ``all_telling`` all of the notice.
    """
    rows = [(n, label, text, telling, n < len(phrases))
            for n, (label, text, *telling) in enumerate([*phrases, *notices])]
    table = spark.createDataFrame(rows, "notice int, label string, text string, words array<string>, phrase boolean")
    split = table.withColumn("_w", _words(F.col("text")))
    runs = split.select("*", F.size(_runs(F.col("_w"))).alias("all_runs"), F.posexplode(_runs(F.col("_w"))).alias("place", "run"))
    own = F.concat(F.lit(" "), F.array_join(F.slice("_w", F.col("place") + 1, RUN), " "), F.lit(" "))
    held = F.transform("words", lambda w, i: F.when(F.contains(own, F.concat(F.lit(" "), w, F.lit(" "))),
                                                    F.pow(F.lit(2), i).cast("int")).otherwise(0))
    return runs.select("notice", "label", "phrase", "all_runs", "place", "run",
                       F.aggregate(held, F.lit(0), lambda a, b: a + b).alias("telling"),
                       (F.pow(F.lit(2), F.size("words")) - 1).cast("int").alias("all_telling"))


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word``
    are their smallest and largest start, and ``score`` is the largest share
    of a phrase or notice found in one span.
    """
    spark = docs.sparkSession
    # One more "run" that every text has brings back the texts without any match, in the same pass.
    marker = F.lit(0).cast("long")
    known = known_runs(spark, phrases, notices)
    every = spark.range(1).select(F.lit(-1).alias("notice"), F.lit(None).cast("string").alias("label"),
                                  F.lit(False).alias("phrase"), F.lit(1).alias("all_runs"),
                                  F.lit(-1).alias("place"), marker.alias("run"),
                                  F.lit(0).alias("telling"), F.lit(0).alias("all_telling"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("_text"), _words(F.col("text")).alias("_w"))
    runs = texts.select("doc_id", "_text", F.size("_w").alias("n_words"),
                        F.posexplode(F.concat(_runs(F.col("_w")), F.array(marker))).alias("at", "run"))
    votes = runs.join(F.broadcast(known.unionByName(every)), "run").withColumn(
        "begin", F.when(F.col("notice") >= 0, F.col("at") - F.col("place")).otherwise(0))
    one = ["doc_id", "_text", "n_words"]
    source = ["notice", "label", "phrase", "all_runs", "all_telling"]
    rows = votes.groupBy(*one, *source, "begin").agg(
        F.count(F.lit(1)).alias("votes"), F.bit_or("telling").alias("telling"), F.collect_set("place").alias("places"))

    # Each diagonal with those that follow closely: a run counts once, however often the text repeats it.
    near = Window.partitionBy(*one, "notice").orderBy("begin").rangeBetween(0, SHIFT)
    held = F.array_size(F.array_distinct(F.flatten(F.collect_list("places").over(near))))
    rows = rows.withColumns({"held": held, "telling": F.bit_or("telling").over(near)})

    # Rows with equal id and text vote together: the marker's votes tell how many there are.
    copies = F.max(F.when(F.col("notice") < 0, F.col("votes")))
    rows = rows.withColumn("copies", copies.over(Window.partitionBy(*one)))
    rows = rows.withColumn("share", F.when(F.col("notice") >= 0, F.col("held") / F.col("all_runs")).otherwise(0.0))
    stands = F.col("phrase") & (F.col("votes") == F.col("copies") * F.col("all_runs"))
    labelled = F.when(F.col("phrase"), stands).otherwise(
        (F.col("share") >= COVERED) & (F.col("telling") == F.col("all_telling")))
    out = rows.groupBy(*one).agg(
        F.first("copies").alias("copies"),
        F.count(F.when(stands, 1)).alias("n_base"),
        F.min(F.when(stands, F.col("begin"))).cast("long").alias("first_word"),
        F.max(F.when(stands, F.col("begin"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(stands, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set(F.when(
            (F.col("notice") >= 0) & labelled, F.col("label")))), ",").alias("labels"),
        F.max(F.when(F.col("phrase") & ~stands, 0.0).otherwise(F.col("share"))).alias("score"))
    return out.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word",
        "base_labels", "labels", "score", F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")

"""Spelling variants of words, found with an index of variable-length grams.

Two words are near if one edit (a character inserted, deleted or replaced) turns one into
the other.  A word's grams are taken from both its ends, and they are as long as the
dictionary says: it holds the grams that more than ``LIST`` words share, and a gram grows
until it is no longer in there.  So no list of words with a gram is long.

An edit affects at most one of a word's two grams unless both cover its place.  If it
spares one, the near word stands in that gram's list.  For the places that both
cover, what stands before and after the place are two frequent grams, and their lists
are merged: the word is listed under the two together.  Every pair from a list is verified.

Null and empty texts have no words.  Rows with equal texts count as often as they occur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.frames import keep
from reelbook.llm.words import free_memory, slices

MIN_LENGTH, MIN_COUNT = 6, 5
#: A gram is long enough once at most so many words have it.
LIST = 16
#: Characters of the shortest gram.
SHORTEST = 3
#: A word's form is the near word that occurs at least so many times as often.
TIMES = 5
#: Different words that a task counts before it hands them on.
COUNTED = 200_000


def count_words(docs: DataFrame, length: int = MIN_LENGTH, least: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for words of Latin letters, A-Z in lower case."""
    pattern = re.compile("[a-zÀ-ÿ]{%d,}" % length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in slices(batch):
                for text in part["text"]:
                    if text.is_valid:
                        # In bytes, lower() changes only A-Z.
                        lowered = text.as_buffer().to_pybytes().lower().decode()
                        found.update(map(itemgetter(0), pattern.finditer(lowered)))
                if len(found) > COUNTED:
                    yield rows()
                    found.clear()
        yield rows()
        free_memory()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _front(size: Column) -> Column:
    return F.substring(F.col("word"), F.lit(1), size)


def _back(size: Column) -> Column:
    return F.substring(F.col("word"), F.length("word") - size + 1, size)


def _places(low: Column, high: Column, key) -> Column:
    return F.when(low <= high, F.transform(F.sequence(low, high), key)).otherwise(F.array().cast("array<string>"))


def index_words(words: DataFrame, most: int = LIST) -> DataFrame:
    """``words`` once for each list it stands in, with the list's ``key``."""
    size = F.length("word")
    grams = words.select("word", F.explode(F.sequence(F.lit(SHORTEST), size)).alias("k")).select("word", "k", F.explode(F.array(
        F.struct(F.lit(True).alias("front"), _front(F.col("k")).alias("gram")),
        F.struct(F.lit(False).alias("front"), _back(F.col("k")).alias("gram")))).alias("g")).select("word", "k", "g.*")
    dictionary = grams.groupBy("front", "gram").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") > most).drop("times")
    frequent = grams.join(dictionary, ["front", "gram"]).groupBy("word").agg(
        F.max(F.when(F.col("front"), F.col("k"))).alias("a"), F.max(F.when(~F.col("front"), F.col("k"))).alias("b"))
    # All characters up to a from the front, or b from the back, are frequent grams.
    known = words.join(frequent, "word", "left").withColumns(
        {c: F.coalesce(c, F.lit(SHORTEST - 1)) for c in ("a", "b")})
    a, b = F.col("a"), F.col("b")
    single = F.array_compact(F.array(F.when(a < size, F.concat(F.lit("<"), _front(a + 1))),
                                     F.when(b < size, F.concat(F.lit(">"), _back(b + 1)))))
    changed = _places(F.greatest(size - 1 - b, F.lit(0)), F.least(a, size - 1),
                      lambda i: F.concat(_front(i), F.lit("*"), _back(size - 1 - i)))
    added = _places(F.greatest(size - b, F.lit(0)), F.least(a, size),
                    lambda i: F.concat(_front(i), F.lit("*"), _back(size - i)))
    return known.select(*words.columns, F.explode(F.array_distinct(F.concat(single, changed, added))).alias("key"))


def near_words(words: DataFrame, most: int = LIST) -> DataFrame:
    """``word, near, near_n``: every word's near words, from rows of ``word, n`` with each word once."""
    listed = keep(index_words(words, most), "gram-lists")
    others = listed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_edit = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    pairs = listed.join(others, "key").where((F.col("word") < F.col("near")) & one_edit)
    pairs = keep(pairs.select("word", "n", "near", "near_n").distinct(), "near-words")
    return pairs.select("word", "near", "near_n").unionByName(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: each step doubles how far every word has been followed.

    A form is several times as frequent as its word, so there are few steps.
    """
    roots = keep(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        followed = keep(roots.join(above, "root", "left"), "word-roots")
        if followed.where(F.col("above").isNotNull()).isEmpty():
            return roots
        roots = followed.select("word", F.coalesce("above", "root").alias("root"))


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for rows of ``word, n`` with each word once.

    The form is the most frequent near word, of equal ones the first in code-point order,
    if it occurs ``times`` as often as the word.  The root is where the forms lead.
    """
    words = keep(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= times * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("f"))
    found = keep(found.select("word", "f.form", "n", "n_near", "f.form_n"), "word-forms")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

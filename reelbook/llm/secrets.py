"""Secrets in texts: candidates by pattern, false alarms removed by a random forest, with DataFrame operations only.

A candidate is a run of at least 16 letters, digits and ``+/_-`` with both a letter
and a digit, or any value that is assigned to or follows a word such as "password" or
"key".  Such a value may be in quotes and then hold spaces; without quotes it ends at
white space, and punctuation after it is left out.  A run inside a longer value is a
candidate too.  Most are no secrets: checksums, ids, file names, prose.  The forest
tells them apart by the candidate's length, how often it changes between kinds of
characters, how much of it is dictionary words, whether it is part of a path, and
the words around it.  It learns from findings that people have labelled.

Null and empty texts have no candidates.  Every place of a candidate is a finding of
its own.  The secret itself is never returned, only its place, length and digest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.frames import keep

#: Most labelled findings that the forest is fitted on.
MAX_LABELLED = 20_000
TREES, DEPTH, SEED = 30, 8, 11
#: Words on each side that count as neighbours.
NEIGHBOURS = 3
#: Entries of the vector that neighbouring words are hashed to.
NEIGHBOUR_SLOTS = 128

_RUN = "[A-Za-z0-9+/_-]{16,}+"
#: A run that holds a digit, found anywhere in a text.
_IN_TEXT = "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])" + _RUN
_SPACE = r"[\x20\x09-\x0D]+"

#: Words that announce a secret, also as a part of a name.
ANNOUNCING = "(?i:password|passwd|passphrase|passcode|pwd|secret|token|credential|key)"
#: Characters of a value without quotes that are looked at, and of the word around a value.
VALUE_LENGTH, WORD_LENGTH = 512, 1024
_STOPS = r"""["'`,;:.)\]}>]"""
#: A name with such a word up to the value, and the value, which is only looked at: it may announce the next one.
#: A name is tried at its beginning only and a row of punctuation at its first character, so that time grows with the text.
_ANNOUNCED = (
    rf"""((?<![\w.-])(?:(?=[\w.-]*?{ANNOUNCING})[\w.-]++["'`)\]]*+\s*+(?:[:=]++>?+|>)\s*+"""
    rf"""|[\w.-]++(?<={ANNOUNCING}s?)["'`)\]]*+\s++(?![:=])(?:(?:is|are|was)\s++)?+)["'`]?+)"""
    r"""(?=((?<=")[^"\r\n]++(?=")|(?<=')[^'\r\n]++(?=')|(?<=`)[^`\r\n]++(?=`)"""
    rf"""|[^\s"'`](?:\S{{0,{VALUE_LENGTH - 2}}}?(?=(?<!{_STOPS}){_STOPS}*+(?:\s|$)|[,;&]["']?\w++["']?[:=]|["'`][,;)\]}}]|</)"""
    rf"""|\S{{{VALUE_LENGTH - 1}}}+)))""")
#: Stands before a value while its word is looked up; no text uses this code point.
_MARK = "\uFDD0"

#: Least share of all words at which a word of a corpus is common; no more than 20,000 words can reach it.
COMMON_SHARE = 1 / 20_000
#: Least occurrences of a common word, which keep the single words of a small corpus out.
COMMON_TIMES = 10
#: Words that names and placeholders are made of and random strings are not.  ``common_words`` finds those of a corpus.
DICTIONARY = [
    "access", "account", "admin", "api", "app", "auth", "backup", "base", "bin", "build", "cache", "change", "client",
    "cloud", "code", "config", "data", "default", "demo", "dev", "doc", "dummy", "example", "file", "get", "hash", "home",
    "host", "http", "image", "index", "insert", "item", "key", "lib", "local", "log", "main", "model", "name", "node",
    "package", "page", "pass", "password", "path", "placeholder", "prod", "project", "public", "python", "release",
    "replace", "request", "sample", "secret", "server", "service", "session", "set", "share", "site", "source", "src",
    "system", "table", "temp", "test", "token", "update", "upload", "user", "value", "version", "web", "your",
]

NUMBERS = ["length", "changes", "distinct", "digits", "capitals", "hexadecimal", "marks", "dictionary", "slashes", "in_path", "assigned"]


def _share(value: Column, kept: str) -> Column:
    """Share of characters that are left when only ``kept`` stays."""
    return F.length(F.regexp_replace(value, f"[^{kept}]", "")) / F.length(value)


def _words(text: Column) -> Column:
    """Words between white space; the empty first word of a text that begins with white space does not count."""
    words = F.split(text, _SPACE)
    return F.when(F.get(words, F.lit(0)) == "", F.slice(words, 2, F.size(words))).otherwise(words)


def _is_mixed(run: Column) -> Column:
    return run.rlike("[0-9]") & run.rlike("[A-Za-z]")


def common_words(docs: DataFrame, share: float = COMMON_SHARE, times: int = COMMON_TIMES) -> list[str]:
    """Frequent words of four or more letters a-z in all texts, in lower case."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
    counts = keep(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where((F.col("n") >= max(times, share * total)) & F.col("word").rlike("^[a-z]{4,}$"))
    return [r.word for r in found.select("word").orderBy("word").collect()]


def _any_of(words: Iterable[str]) -> str:
    """A pattern for the longest of ``words`` at a place, which tries their common beginnings once."""
    rests = defaultdict(list)
    for word in words:
        rests[word[:1]].append(word[1:])
    ends = bool(rests.pop("", None))
    if not rests:
        return ""
    return f"(?:{'|'.join(first + _any_of(rest) for first, rest in sorted(rests.items()))}){'?' * ends}"


def find_candidates(texts: DataFrame, *carried: str, dictionary: Iterable[str] = DICTIONARY) -> DataFrame:
    """One row per candidate in ``text``: the ``carried`` columns, its ``word`` (place, from 0) and the features."""
    text = F.col("text")
    marked = F.regexp_replace(F.translate(text, _MARK, "?"), _ANNOUNCED, f"$1{_MARK}")
    holding = texts.where(text.rlike(_IN_TEXT) | text.rlike(ANNOUNCING)).select(
        *carried, _words(text).alias("_w"), _words(marked).alias("_marked"),
        *[F.regexp_extract_all(text, F.lit(_ANNOUNCED), F.lit(k)).alias(name) for k, name in ((1, "_lead"), (2, "_value"))])
    at = F.filter(F.sequence(F.lit(0), F.size("_w") - 1), lambda i: F.get("_w", i).rlike(_IN_TEXT))
    runs = F.flatten(F.transform(at, lambda i: F.transform(
        F.filter(F.regexp_extract_all(F.get("_w", i), F.lit(f"({_RUN})"), F.lit(1)), _is_mixed),
        lambda v: F.struct(i.alias("word"), F.lit(None).cast("string").alias("_lead"), v.alias("_value")))))
    places = F.flatten(F.transform("_marked", lambda w, i: F.array_repeat(i, F.length(w) - F.length(F.translate(w, _MARK, "")))))
    announced = F.transform(F.arrays_zip(places.alias("word"), "_lead", "_value"), lambda x: F.struct(
        x["word"].alias("word"), x["_lead"].alias("_lead"), x["_value"].alias("_value")))
    # A value that is a run as a whole is among the runs already.
    announced = F.filter(announced, lambda x: ~(x["_value"].rlike(f"^{_RUN}$") & _is_mixed(x["_value"])))

    def word(at: Column) -> Column:
        return F.substring(F.get("_w", at), 1, WORD_LENGTH)

    # What is needed of the words around is taken here, so that the text isn't carried along with each finding.
    placed = F.transform(F.concat(runs, announced), lambda x: F.struct(
        x["word"].alias("word"), x["_lead"].alias("_lead"), x["_value"].alias("_value"), word(x["word"]).alias("_whole"),
        F.array(*[word(x["word"] + k) for k in range(-NEIGHBOURS, NEIGHBOURS + 1) if k]).alias("_around")))
    near = F.filter(F.transform("_around", lambda w: F.regexp_replace(F.lower(w), "[^a-z]", "")),
                    lambda w: F.coalesce(w != "", F.lit(False)))
    rows = holding.select(*carried, F.explode(placed).alias("_found")).select(*carried, "_found.*").withColumn("_near", near)
    value, before = F.col("_value"), F.coalesce(F.col("_lead"), F.expr("substring_index(_whole, _value, 1)"))
    # What leads to the candidate, such as "password=", is a neighbour too.
    own = F.filter(F.split(F.lower(before), "[^A-Za-z]+"), lambda w: w != "")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        value, "[0-9]+", "0"), "[A-Z]+", "1"), "[a-z]+", "2"), "[^0-2]+", "3")
    rest = F.regexp_replace(F.lower(value), _any_of(dictionary), "")
    return rows.select(
        *carried, F.col("word").cast("long").alias("word"), F.sha2(value, 256).alias("secret_sha256"),
        F.length(value).cast("double").alias("length"),
        (F.length(kinds) / F.length(value)).alias("changes"),
        (F.size(F.array_distinct(F.split(value, ""))) / F.length(value)).alias("distinct"),
        _share(value, "0-9").alias("digits"), _share(value, "A-Z").alias("capitals"),
        _share(value, "0-9a-f").alias("hexadecimal"), (1 - _share(value, "0-9A-Za-z")).alias("marks"),
        (1 - F.length(rest) / F.length(value)).alias("dictionary"),
        _share(value, "/").alias("slashes"),
        F.col("_whole").rlike(r"://|(^|[^A-Za-z0-9])[.~]?/|\.[a-z]{2,4}$").cast("double").alias("in_path"),
        (before.rlike("[=:]>?\\s*[\"']?$") | F.col("_whole").rlike("^[\"']")).cast("double").alias("assigned"),
        F.concat("_near", own).alias("neighbours"))


def fit_forest(labelled: DataFrame, most: int = MAX_LABELLED, dictionary: Iterable[str] = DICTIONARY) -> PipelineModel | None:
    """Train on ``text`` (with candidates) and ``is_secret`` (for all candidates in the text); no model without any."""
    rows = find_candidates(labelled.where(F.col("is_secret").isNotNull()), "is_secret", dictionary=dictionary).orderBy(
        F.xxhash64("secret_sha256", "word")).limit(most)
    # The forest reads its rows several times.
    rows = keep(rows.withColumn("label", F.col("is_secret").cast("double")), "labelled-findings")
    if rows.isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="onethird")
    return Pipeline(stages=[
        HashingTF(inputCol="neighbours", outputCol="_hashed", numFeatures=NEIGHBOUR_SLOTS, binary=True),
        VectorAssembler(inputCols=[*NUMBERS, "_hashed"], outputCol="features"), forest]).fit(rows)


def find_secrets(docs: DataFrame, model: PipelineModel | None, dictionary: Iterable[str] = DICTIONARY) -> DataFrame:
    """Every candidate in ``docs``: ``doc_id, word, secret_sha256, length, score, is_secret``.

    ``dictionary`` has to be the one that the model was fitted with.
    Without a model nothing is known to be a false alarm, and every candidate has score 1.
    """
    candidates = find_candidates(docs, "doc_id", dictionary=dictionary)
    scored = candidates if model is None else model.transform(candidates)
    # A model that has only seen false alarms gives no second probability.
    score = F.lit(1.0) if model is None else F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return scored.select("doc_id", "word", "secret_sha256", F.col("length").cast("int").alias("length"),
                         score.alias("score"), (score >= 0.5).alias("is_secret"))

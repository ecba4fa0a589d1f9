"""Quality rules whose limits follow the data instead of being fixed.

For each language and source, mergeable quantile sketches (KLL) describe how
texts of that group usually look.  A text is rejected where it lies far
outside its own group.  Sketches are built per task and merged, so a source
with a third of all rows costs no more than any other.  The fewer texts a group
has, the more its language counts too, and for small languages the whole corpus.
There is no size at which this changes at once.

A text always fails that has fewer than ``MIN_WORDS`` words, or more than half
of whose words lie in three-word runs that the text repeats.

Null and empty texts have no words and fail.  A null language or source is a
group of its own.  Repeated rows are judged alike.  Input columns named like a
measure are replaced by it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.frames import add_columns, keep, pack_row, unpack_row
from reelbook.llm.words import LINES, SPACED, find_words, mix, rolling, whole_runs

MIN_WORDS = 50
#: Judged texts at which a group counts as much as the next wider group.  From here on its median is always accepted.
EVEN = 20
#: Accuracy parameter of the sketches: ranks are off by about 1 %.
SKETCH_K = 400

#: SQL of each ratio, the least distance from the median that counts as far, and whether low values are judged too.
RATIOS = {
    "symbols_per_word": ("n_symbols / n_words", 0.25, False),
    "chars_per_word": ("word_chars / n_words", 2.5, True),
    "repeated_share": ("n_repeat_words / n_words", 0.4, False),
    "duplicate_lines_share": ("n_dup_lines / greatest(n_lines, 1)", 0.6, False),
}
#: A value is far from its group's median beyond this many times the distance of the 10 % quantile on the inner side.
FAR = 8.0

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
#: Bytes that begin a character in UTF-8.
_LEADING = np.ones(256, bool)
_LEADING[0x80:0xC0] = False

MEASURES = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
            "n_repeat_words long")


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int32 if len(flags) < 1 << 31 else np.int64)
    np.cumsum(flags, out=total[1:])
    return total[at[1:]] - total[at[:-1]]


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text; see ``MEASURES``."""
    words = find_words(texts, SPACED)
    count = len(texts)
    owner = words.text_of

    runs = whole_runs(words, 3)
    in_text = mix(rolling(words.hashes, 3)[runs] + mix(owner[runs].astype(np.uint64)))
    _, which, times = np.unique(in_text, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(owner) + 2, bool)
    for k in range(3):
        repeated[runs[times[which] > 1] + k] = True

    lines = find_words(texts, LINES)
    # A line is filled if a word begins in it.
    full = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_owner = lines.text_of[full]
    _, firsts = np.unique(mix(lines.hashes[full] + mix(line_owner.astype(np.uint64))), return_index=True)
    n_lines = np.bincount(line_owner, minlength=count)
    return {
        "n_words": words.counts,
        "word_chars": _per_text(SPACED[words.data] & _LEADING[words.data], words.at),
        "n_symbols": _per_text(_SYMBOLS[words.data], words.at),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(line_owner[firsts], minlength=count),
        "n_repeat_words": np.bincount(owner[repeated[:len(owner)]], minlength=count),
    }


def measure(docs: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the measures of each text and ``base_failed``."""
    out = add_columns(docs, MEASURES, lambda b: measure_texts(b["text"]), drop=drop)
    return out.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                          | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def _quantiles(sketch: str) -> list[Column]:
    return [F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.1, 0.5, 0.9)]


def _blend(own: list[Column], wider: list[Column], count: Column) -> tuple[list[Column], Column]:
    """Quantiles between those of a group and of the next wider one, and how far the true median may be from theirs.

    The second is the deviation of a value that is the group's median with the
    group's weight and else the wider one's.
    """
    weight = count / (count + EVEN)
    between = [weight * a + (1 - weight) * b for a, b in zip(own, wider)]
    return between, F.sqrt(weight * (1 - weight)) * F.abs(own[1] - wider[1])


def limits(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted ratios per language and source, from all texts that pass the base rules."""
    judged = measured.where(~F.col("base_failed"))
    sketches = judged.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.kll_sketch_agg_double(F.expr(ratio), SKETCH_K).alias(name) for name, (ratio, _, _) in RATIOS.items()])
    sketches = keep(sketches, "quality-sketches")

    def merged(by: list[str], suffix: str) -> DataFrame:
        out = sketches.groupBy(*by).agg(
            F.sum("_n").alias(f"_n{suffix}"),
            *[F.kll_merge_agg_double(name).alias(f"{name}{suffix}") for name in RATIOS])
        return out.withColumnsRenamed({c: f"{c}{suffix}" for c in by})

    wide, whole = merged(["lang"], "_lang"), merged([], "_all")
    joined = (sketches.join(wide, F.col("lang").eqNullSafe(F.col("lang_lang")), "left")
              .join(whole, F.lit(True), "left"))
    bounds = []
    for name, (_, least, both) in RATIOS.items():
        whole_corpus, language, own = (_quantiles(f"{name}{suffix}") for suffix in ("_all", "_lang", ""))
        wider, _ = _blend(language, whole_corpus, F.col("_n_lang"))
        (low, middle, high), doubt = _blend(own, wider, F.col("_n"))
        bounds.append((middle + doubt + F.greatest(FAR * (middle - low), F.lit(least))).alias(f"{name}_max"))
        if both:
            bounds.append((middle - doubt - F.greatest(FAR * (high - middle), F.lit(least))).alias(f"{name}_min"))
    return joined.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *bounds)


def judge(measured: DataFrame, accepted: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: passed the base rules and lies within the limits of its group."""
    joined = measured.join(accepted, F.col("lang").eqNullSafe(F.col("_lang"))
                           & F.col("source").eqNullSafe(F.col("_source")), "left")
    tests = []
    for name, (ratio, _, both) in RATIOS.items():
        value = F.try_divide(*(F.expr(x) for x in ratio.split(" / ")))
        tests.append(value <= F.col(f"{name}_max"))
        if both:
            tests.append(value >= F.col(f"{name}_min"))
    within = F.coalesce(reduce(lambda a, b: a & b, tests), F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & within).drop(*accepted.columns)


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its measures and the verdict, without the text."""
    measured = keep(measure(docs.select("doc_id", "lang", "source", "text"), drop=("text",)), "quality-measures")
    return judge(measured, keep(limits(measured), "quality-limits"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns unchanged."""
    accepted = keep(limits(measure(docs.select("lang", "source", "text"), drop=("text",))), "quality-limits")
    used = ("text", "lang", "source")
    return unpack_row(judge(measure(pack_row(docs, *used)), accepted).where("kept"), docs, *used)

"""Mixing sources to target weights by temperature, with DataFrame operations only.

A source with share p of all tokens gets a weight in proportion to p ** a.  With
a = 1 sources keep their shares, with a = 0 all weigh the same.  The exponent is
bisected until the mix meets a target: a repetition limit (no source is read
more than so many times) or an entropy, as a share of the highest possible.

The weights are then realised exactly, not drawn: each source has a budget of
tokens and is read in epochs.  Texts lie in blocks of about ``BLOCK_TOKENS``
tokens; every epoch goes through the blocks in an order of its own, and the last
epoch stops where the budget is used up.  Only the block in which it stops is
looked at text by text.

Without a budget the mix is the smallest that holds every text at least once.

A null source counts as the source ''.  A text without words weighs one token.
Rows with equal ids are rows of their own.  Input columns named like a result
column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbook.llm.frames import keep

BLOCK_TOKENS = 1_000_000
MAX_EPOCHS = 2.0
#: Points tried in one pass over the sources: as many as six bisections can tell apart.
_POINTS, _PASSES = 64, 5


def count_tokens(text: Column) -> Column:
    """Words between white space, at least 1."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)), F.lit(1)).cast("long")


def source_shares(tokens: DataFrame) -> DataFrame:
    """Tokens of each source and its share of all; ``tokens`` has ``source`` and ``n_tokens``."""
    totals = tokens.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.sum("n_tokens").alias("total"))
    return totals.join(totals.agg(F.sum("total").alias("_all")), F.lit(True)).select(
        "source", "total", (F.col("total") / F.col("_all")).alias("share"))


def solve_exponent(shares: DataFrame, max_epochs: float | None = MAX_EPOCHS, entropy: float | None = None,
                   budget: int | None = None) -> float:
    """The smallest exponent, so the flattest mix, that keeps to the repetition limit or the entropy.

    Both fall as the exponent rises, so the exponent can be bisected.  Each
    pass tries the points of six bisections at once over the small table of
    sources and brings back one number per point.
    """
    if (max_epochs is None) == (entropy is None):
        raise ValueError("give either max_epochs or entropy")
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        width = (high - low) / _POINTS
        tried = shares.select("share", "total", F.explode(F.sequence(F.lit(0), F.lit(_POINTS))).alias("point"))
        raised = tried.withColumn("raised", F.pow("share", F.lit(low) + F.col("point") * width))
        if entropy is not None:
            sums = raised.groupBy("point").agg(
                F.sum("raised").alias("z"), F.sum(F.col("raised") * F.ln("raised")).alias("zl"), F.count("*").alias("n"))
            value = F.when(F.col("n") > 1, (F.ln("z") - F.col("zl") / F.col("z")) / F.ln("n")).otherwise(0.0)
            limit = entropy
        else:
            sums = raised.groupBy("point").agg(
                F.sum("raised").alias("z"), F.max(F.col("raised") / F.col("total")).alias("most"),
                F.min(F.col("raised") / F.col("total")).alias("least"))
            value = F.col("most") / F.col("least") if budget is None else F.col("most") * budget / F.col("z")
            limit = max_epochs
        met = sums.where(value <= limit + 1e-12).agg(F.min("point")).first()[0]
        if met is None:
            return high
        if met == 0:
            return low
        low, high = low + (met - 1) * width, low + met * width
    return high


def weigh_sources(shares: DataFrame, exponent: float, budget: int | None = None) -> DataFrame:
    """``source, total, weight, quota``: the normalised weights and each source's tokens in the mix."""
    raised = shares.withColumn("_raised", F.pow("share", F.lit(exponent)))
    sums = raised.agg(F.sum("_raised").alias("_z"), F.max(F.col("total") / F.col("_raised")).alias("_needed"))
    size = F.col("_needed") * F.col("_z") if budget is None else F.lit(budget)
    return raised.join(sums, F.lit(True)).withColumn("weight", F.col("_raised") / F.col("_z")).select(
        "source", "total", "weight", F.round(F.col("weight") * size).cast("long").alias("quota"))


def mix_sources(docs: DataFrame, max_epochs: float | None = MAX_EPOCHS, entropy: float | None = None,
                budget: int | None = None, seed: int = 17, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The rows of the mix: ``docs`` (with ``source`` and ``n_tokens``), each row once for every time it is read.

    Adds ``weight`` (of the source), ``epoch``, ``block`` and ``turn``, from 0
    to 1: in the order of ``turn`` sources keep their weights all the way.
    """
    docs = docs.drop("weight", "epoch", "block", "turn")
    shares = keep(source_shares(docs), "mix-shares")
    if shares.isEmpty():
        return docs.selectExpr("*", "0D weight", "0 epoch", "0L block", "0D turn")
    weights = keep(weigh_sources(shares, solve_exponent(shares, max_epochs, entropy, budget), budget), "mix-weights")
    by_source = weights.select(F.col("source").alias("_source"), "total", "weight", "quota")
    blocks = F.ceil(F.col("total") / F.lit(block_tokens))
    placed = docs.join(by_source, F.coalesce("source", F.lit("")) == F.col("_source")).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "n_tokens", F.lit(seed)), blocks)).drop("total", "weight", "quota")

    sizes = keep(placed.groupBy("_source", "block").agg(F.sum("n_tokens").alias("size")), "mix-blocks")
    epochs = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("quota") / F.col("total")), F.lit(1)).cast("int") - 1)
    order = Window.partitionBy("_source", "epoch").orderBy(F.xxhash64("epoch", "block", F.lit(seed)), "block")
    plan = sizes.join(by_source, "_source").withColumn("epoch", F.explode(epochs))
    plan = plan.withColumn("before", F.sum("size").over(order) - F.col("size")).withColumn(
        "left", F.col("quota") - F.col("epoch") * F.col("total") - F.col("before")).where("left > 0")
    plan = keep(plan.select("_source", "block", "epoch", "weight", "left", "size", (
        (F.col("epoch") * F.col("total") + F.col("before")) / F.col("quota")).alias("turn")), "mix-plan")

    whole = placed.join(plan.where("left >= size"), ["_source", "block"])
    cut = placed.join(plan.where("left < size"), ["_source", "block"])
    within = Window.partitionBy("_source", "epoch", "block").orderBy(
        F.xxhash64("doc_id", "epoch", F.lit(seed)), "doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    cut = cut.withColumn("_read", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).where("_read < left")
    return whole.unionByName(cut.drop("_read")).select(*docs.columns, "weight", "epoch", "block", "turn")

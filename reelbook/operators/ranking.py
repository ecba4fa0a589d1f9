"""Positions and top-k lists that stay parallel when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions_within(df: DataFrame, by: Sequence[str], coarse: Sequence[str],
                     fine: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """1-based position of each row within ``by``, ordered by ``coarse`` then ``fine``.

    A plain ``row_number`` over ``by`` would sort a whole group in one
    task.  Here rows are numbered inside the much smaller (by, coarse)
    groups, and each such group's offset is the running count of the
    groups before it, computed over one aggregated row per group.
    ``coarse`` columns must be non-null and sort ascending.
    """
    counts = df.groupBy(*by, *coarse).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*by).orderBy(*coarse)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*by, *coarse).orderBy(*fine)
    numbered = df.withColumn("_rn", F.row_number().over(inner))
    out = numbered.join(offsets, [*by, *coarse])
    return out.withColumn(pos_col, F.col("_offset") + F.col("_rn")).drop("_offset", "_rn")


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most k rows per partition, so nothing large reaches one task.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))

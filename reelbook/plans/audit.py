"""Where every export row went: into the ledger, or why not.

A row's fate is ``kept`` if a ledger row comes from it, alone or in a matched
pair, and otherwise the first of these that holds:

* ``other_list``: it is on another list than the watchlist;
* ``repeat``: an earlier row in file order says the same;
* ``no_key``: it has no match key, so it can neither match nor stand alone;
* ``no_year``: its release year is not a number (series);
* ``no_date``: no site says when the film was added.

Rows are identified by file and line; copies of a line count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.functions import WATCHLIST_TITLE, digits_to_int
from reelbook.operators import watchlist as wl
from reelbook.plans.ledger import current_watchlist
from reelbook.sources.tables import Tables

AUDIT_COLUMNS = ["source", "export_id", "row_no", "user_id", "fate"]


def rating_fates(vote_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Fates of rating rows; of equal ratings the first in file order is the kept one."""
    same = Window.partitionBy("user_id", "date_text", "title", "year_text").orderBy(*wl.file_order_columns())
    ordered = wl.with_file_time(wl.distinct_rows(vote_rows), export_files).withColumn(
        "_nth", F.row_number().over(same))
    fate = (F.when(F.col("_nth") > 1, "repeat")
            .when(digits_to_int("year_text").isNull(), "no_year").otherwise("kept"))
    return ordered.select(F.lit("votes").alias("source"), "export_id", "row_no", "user_id", fate.alias("fate"))


def watchlist_fates(list_rows: DataFrame, legacy_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Fates of both sites' list rows.

    Each step of the match that a row reaches gives a fate; the furthest step
    decides, and among several pairs of one row the best.
    """
    first = current_watchlist(list_rows, export_files)
    current = wl.current_side(first)
    pairs = wl.outer_match(wl.legacy_side(legacy_rows, export_files), current)
    fields = wl.pair_fields()
    outcome = (F.when(fields["release_year"].isNull(), _step(1, "no_year"))
               .when(fields["added_year"].isNull(), _step(2, "no_date")).otherwise(_step(0, "kept")))
    sides = F.array(*[F.struct(F.lit(source).alias("source"), F.col(f"{side}_export_id").alias("export_id"),
                               F.col(f"{side}_row_no").alias("row_no"))
                      for source, side in (("lists", "current"), ("legacy", "legacy"))])
    matched = (pairs.select("user_id", outcome.alias("step"), F.explode(sides).alias("row"))
               .where(F.col("row.export_id").isNotNull()).select("row.*", "user_id", "step"))
    keyless = current.where(F.col("match_key").isNull()).select(
        F.lit("lists").alias("source"), F.col("current_export_id").alias("export_id"),
        F.col("current_row_no").alias("row_no"), "user_id", _step(3, "no_key").alias("step"))
    watched = F.col("list_title").eqNullSafe(F.lit(WATCHLIST_TITLE))
    listed = list_rows.select(F.lit("lists").alias("source"), "export_id", "row_no", "user_id",
                              F.when(watched, _step(4, "repeat")).otherwise(_step(4, "other_list")).alias("step"))
    old = legacy_rows.select(F.lit("legacy").alias("source"), "export_id", "row_no", "user_id",
                             _step(4, "no_key").alias("step"))
    steps = matched.unionByName(keyless).unionByName(listed).unionByName(old)
    return (steps.groupBy("source", "export_id", "row_no")
            .agg(F.min("user_id").alias("user_id"), F.min("step").alias("step"))
            .select("source", "export_id", "row_no", "user_id", F.col("step.fate").alias("fate")))


def _step(order: int, fate: str) -> Column:
    return F.struct(F.lit(order).alias("order"), F.lit(fate).alias("fate"))


def input_row_audit(vote_rows: DataFrame, list_rows: DataFrame, legacy_rows: DataFrame,
                    export_files: DataFrame) -> DataFrame:
    """One row per export row: ``source`` (votes, lists or legacy), its place, its owner and its fate."""
    return rating_fates(vote_rows, export_files).unionByName(
        watchlist_fates(list_rows, legacy_rows, export_files)).select(*AUDIT_COLUMNS)


def run_input_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return input_row_audit(t.vote_rows(), t.list_rows(), t.legacy_rows(), t.export_files())

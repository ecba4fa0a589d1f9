"""Every past state of the ledger, from one pass over the export files.

A file that lands late takes its place in file order and so can change rows that were there
before.  Instead of rebuilding the ledger for every landing, each step of the
reconciliation here gives rows with the period in which they hold:

* a rating holds from the first landing of a file that has it;
* of equal watchlist rows the first in file order holds, until an earlier one lands;
* an old-site row has the plain key until a row with the same key lands that comes before it;
* both sites' rows are matched separately in each period in which neither changes.

The periods of equal ledger rows are then added up.

Each step sorts rows in memory.  It is therefore dealt out to a number of
tasks that follows the number of input rows, not to the session's fixed number.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.functions import match_key, strict_site_time_year
from reelbook.operators import watchlist as wl
from reelbook.plans.ledger import LEDGER_COLUMNS, normalize_ratings
from reelbook.sources.tables import Tables

#: End of periods that last; no file lands then.
FOREVER = "9999-12-31 00:00:00"

#: Input rows for each task of a step; a few hundred MB with all that is sorted at once.
ROWS_PER_TASK = 200_000


def _forever():
    return F.lit(FOREVER).cast("timestamp_ntz")


def tasks_for(*tables: DataFrame) -> int:
    """Tasks that share the tables' rows: one per core at least, and none with many more than ``ROWS_PER_TASK``.

    The rows are counted here; a Parquet scan takes the counts from the files' footers.
    """
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(sum(t.count() for t in tables) / ROWS_PER_TASK))


def with_landing(rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Rows with ``landed`` and ``place``, their place in file order.  Rows of unknown files never landed."""
    files = export_files.select("export_id", "exported_at", F.col("received_at").alias("landed"))
    return rows.join(files, "export_id").withColumn("place", F.struct(
        F.col("exported_at").isNull().alias("undated"), "exported_at", "export_id", "row_no"))


def current_periods(list_rows: DataFrame, export_files: DataFrame, tasks: int) -> DataFrame:
    """Deduplicated watchlist rows in the shape of :func:`wl.current_side`, with ``begin`` and ``end``."""
    same = ["user_id", "title", "year_text"]
    lines = wl.filter_watchlist(list_rows.repartition(tasks, "export_id", "row_no"))
    rows = with_landing(lines, export_files).repartition(tasks, *same)
    so_far = Window.partitionBy(*same).orderBy("landed").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    first = rows.withColumn("_first", F.min("place").over(so_far)).where(F.col("_first") == F.col("place"))
    following = F.lead("landed").over(Window.partitionBy(*same).orderBy("landed"))
    kept = first.withColumns({"begin": F.col("landed"), "end": F.coalesce(following, _forever()),
                              "added_year": strict_site_time_year("date_text")})
    side = wl.current_side(kept, ("user_id", "begin", "end"))
    return side.where(wl.has_key(F.col("current_added_year")))


def legacy_periods(legacy_rows: DataFrame, export_files: DataFrame, tasks: int) -> DataFrame:
    """Old-site rows with the key they have in each period, in the shape of :func:`wl.legacy_side`."""
    rows = with_landing(legacy_rows, export_files).withColumn("match_key", match_key("year_text", "movie"))
    rows = rows.where(wl.has_key(wl.legacy_added_year())).repartition(tasks, "user_id", "match_key")
    earlier = Window.partitionBy("user_id", "match_key").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_repeat_from", F.greatest(F.col("landed"), F.coalesce(F.min("landed").over(earlier), _forever())))
    period = F.explode(F.array(
        F.struct(F.lit(0).alias("occurrence"), F.col("landed").alias("begin"), F.col("_repeat_from").alias("end")),
        F.struct(F.lit(1).alias("occurrence"), F.col("_repeat_from").alias("begin"), _forever().alias("end"))))
    periods = wl.disambiguate(rows.withColumn("_p", period).select("*", "_p.*")).where(F.col("begin") < F.col("end"))
    return periods.where(F.col("match_key").isNotNull()).select(
        "user_id", "begin", "end", "match_key", F.col("export_id").alias("legacy_export_id"), F.col("row_no").alias("legacy_row_no"),
        "movie", F.col("year_text").alias("legacy_year_text"), "date_added_kp", "orig_name")


def split_periods(sides: list[DataFrame], by: list[str], tasks: int) -> list[DataFrame]:
    """The same rows with their periods cut wherever a period of any side with equal ``by`` begins or ends."""
    ends = sides[0].select(*by, "begin", "end")
    for more in sides[1:]:
        ends = ends.unionByName(more.select(*by, "begin", "end"))
    cuts = F.array_sort(F.array_union(F.collect_set("begin"), F.collect_set("end")))
    piece = F.transform("_cuts", lambda at, n: F.struct(at.alias("at"), F.get("_cuts", n + 1).alias("until")))
    pieces = ends.repartition(tasks, *by).groupBy(*by).agg(cuts.alias("_cuts")).select(*by, piece.alias("_pieces"))
    inside = F.explode(F.filter("_pieces", lambda p: (p["at"] >= F.col("begin")) & (p["at"] < F.col("end"))))
    return [side.repartition(tasks, *by).join(pieces, by).withColumn("_piece", inside).withColumns(
        {"begin": F.col("_piece.at"), "end": F.col("_piece.until")}).drop("_pieces", "_piece") for side in sides]


def add_up_periods(rows: DataFrame, tasks: int) -> DataFrame:
    """Longest periods in which equally many of the rows equal in the ledger's columns hold."""
    change = F.explode(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("by")),
                               F.struct(F.col("end").alias("at"), F.lit(-1).alias("by"))))
    changes = (rows.repartition(tasks, *LEDGER_COLUMNS).select(*LEDGER_COLUMNS, change.alias("c"))
               .groupBy(*LEDGER_COLUMNS, F.col("c.at").alias("valid_from")).agg(F.sum("c.by").alias("by")).where("by != 0"))
    in_time = Window.partitionBy(*LEDGER_COLUMNS).orderBy("valid_from")
    periods = changes.withColumns({"copies": F.sum("by").over(in_time), "valid_to": F.lead("valid_from").over(in_time)})
    return periods.where("copies > 0").select(
        *LEDGER_COLUMNS, "copies", "valid_from", F.nullif(F.col("valid_to"), _forever()).alias("valid_to"))


def ledger_history(vote_rows: DataFrame, list_rows: DataFrame, legacy_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Ledger rows with the periods in which the ledger holds them, and how often."""
    tasks = tasks_for(vote_rows, list_rows, legacy_rows)
    rating = ["user_id", "date_text", "title", "year_text"]
    first = with_landing(vote_rows, export_files).repartition(tasks, *rating).groupBy(*rating).agg(F.min("landed").alias("begin"))
    seen = normalize_ratings(first, ("user_id", "begin")).withColumn("end", _forever())
    sides = [legacy_periods(legacy_rows, export_files, tasks), current_periods(list_rows, export_files, tasks)]
    by = ("user_id", "begin", "end")
    sides = [side.repartition(tasks, *by, "match_key") for side in split_periods(sides, ["user_id", "match_key"], tasks)]
    unseen = wl.merge_pairs(wl.outer_match(*sides, by), by=by).withColumn("seen", F.lit(0))
    columns = [*LEDGER_COLUMNS, "begin", "end"]
    return add_up_periods(seen.select(*columns).unionByName(unseen.select(*columns)), tasks)


def ledger_as_of(history: DataFrame, time) -> DataFrame:
    """The ledger as it stood at ``time``, from its history."""
    held = history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
    return held.select(*LEDGER_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy")).drop("_copy")


def run_ledger_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger_history(t.vote_rows(), t.list_rows(), t.legacy_rows(), t.export_files())

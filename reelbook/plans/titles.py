"""Films told apart by more than an exact title: film ids for export rows, and misspelt titles.

``resolve_film_ids`` gives every export row the film id that watchlist snapshots know
for its title and year.  ``match_misspelt_titles`` finds watchlist films that exact matching
missed because the two sites spell them differently, and with them their original add years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.functions import dotted_date_year, normalize_title
from reelbook.operators import watchlist as wl
from reelbook.plans.ledger import match_watchlists
from reelbook.session import work_path
from reelbook.sources.tables import Tables

#: Most edits between two spellings of a title, and characters of the shorter one that each edit needs.
MOST_EDITS, PER_EDIT = 2, 5


def _film(title: str) -> dict[str, Column]:
    """What films are matched by: the normalized title and the first year."""
    return {"_title": normalize_title(title), "_year": F.substring("year_text", 1, 4)}


def resolve_film_ids(vote_rows: DataFrame, list_rows: DataFrame, legacy_rows: DataFrame,
                     snapshot_films: DataFrame) -> DataFrame:
    """One row per export line: how many film ids fit its title and year, and the id if just one does.

    The snapshots are first reduced to one row per title and year, so a film that
    stands on many lists costs no more than any other.
    """
    known = snapshot_films.select("film_id", "title", "year_text").distinct().withColumns(_film("title"))
    known = known.groupBy("_title", "_year").agg(
        F.count_distinct("film_id").alias("_ids"), F.min("film_id").alias("_id"))

    def lines(source: str, rows: DataFrame, title: str) -> DataFrame:
        once = wl.distinct_rows(rows.select("export_id", "row_no", "user_id", title, "year_text"))
        return once.withColumns(_film(title)).select(
            F.lit(source).alias("source"), "export_id", "row_no", "user_id", "_title", "_year")

    rows = lines("votes", vote_rows, "title").unionByName(lines("lists", list_rows, "title")).unionByName(
        lines("legacy", legacy_rows, "movie"))
    return rows.join(known, ["_title", "_year"], "left").select(
        "source", "export_id", "row_no", "user_id", F.when(F.col("_ids") == 1, F.col("_id")).alias("film_id"),
        F.coalesce("_ids", F.lit(0)).cast("long").alias("candidates"))


def _pieces(title: str, of_length: str) -> Column:
    """Pieces of a title that may equal those of a title with ``of_length`` characters, which has one more than it may have edits.

    Some piece is spared that has as many edits before it as pieces, and so no more after it than
    pieces follow.  Only the places are taken to which so few edits, and the difference in
    length, can have moved it; for a title of that length itself, this is the piece's own place.
    """
    edits = f"least({MOST_EDITS}, {of_length} div {PER_EDIT})"
    longer = f"(length({title}) - {of_length})"
    begin, end = (f"({i} * {of_length} div ({edits} + 1))" for i in ("i", "(i + 1)"))
    first, last = f"greatest(-i, {longer} - {edits} + i)", f"least(i, {longer} + {edits} - i)"
    places = "array(0)" if of_length == f"length({title})" else f"IF({first} <= {last}, sequence({first}, {last}), array())"
    piece = (f"transform({places}, d -> IF({begin} + d < 0, NULL, "
             f"struct({of_length} AS of_length, i AS number, substring({title}, {begin} + d + 1, {end} - {begin}) AS piece)))")
    return F.expr(f"flatten(transform(sequence(0, {edits}), i -> {piece}))")


def similar_titles(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Pairs of rows equal in ``by`` whose ``left_title`` and ``right_title`` are few edits apart, with ``edits``.

    Right titles are listed under each of their pieces and left titles look
    for pieces of the lengths that right titles with equal ``by`` have, so only titles with a piece in common are compared.
    """
    listed = right.select("*", F.explode(_pieces("right_title", "length(right_title)")).alias("_p"))
    lengths = right.groupBy(*by).agg(F.collect_set(F.length("right_title")).alias("_lengths"))
    near = F.filter("_lengths", lambda n: F.abs(n - F.length("left_title")) <= MOST_EDITS)
    wanted = left.join(lengths, by).withColumn("_length", F.explode(near)).drop("_lengths")
    wanted = wanted.withColumn("_p", F.explode(F.array_distinct(F.array_compact(_pieces("left_title", "_length")))))
    allowed = F.least(F.lit(MOST_EDITS), F.floor(F.least(F.length("left_title"), F.length("right_title")) / PER_EDIT))
    pairs = wanted.drop("_length").join(listed, [*by, "_p"]).withColumn("edits", F.levenshtein("left_title", "right_title", MOST_EDITS))
    return pairs.where((F.col("edits") >= 0) & (F.col("edits") <= allowed)).drop("_p").distinct()


def match_misspelt_titles(list_rows: DataFrame, legacy_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Watchlist films of both sites that only match when spelling differences are allowed.

    A row takes part only with its single nearest partner, and only if it is that
    partner's single nearest too; anything less clear is left alone.  The
    unmatched rows are written once, so that the match runs once for both sides.
    """
    spark, path = list_rows.sparkSession, work_path(list_rows.sparkSession, "unmatched-titles")
    unmatched = match_watchlists(list_rows, legacy_rows, export_files).where(F.col("side") != wl.SIDE_BOTH)
    unmatched = unmatched.withColumns({"left_title": normalize_title("title"), "right_title": normalize_title("movie"),
                                       "legacy_year": dotted_date_year("date_added_kp").cast("int")})
    unmatched.write.parquet(path)
    rows = spark.read.schema(unmatched.schema).parquet(path)
    current = rows.where(F.col("side") == wl.SIDE_CURRENT).select(
        "user_id", F.col("current_year_text").alias("year_text"), "left_title", "title", "current_export_id", "current_row_no",
        F.col("current_added_year").alias("current_year"))
    legacy = rows.where(F.col("side") == wl.SIDE_LEGACY).select(
        "user_id", F.col("legacy_year_text").alias("year_text"), "right_title", "movie", "legacy_export_id", "legacy_row_no", "legacy_year")
    pairs = similar_titles(current, legacy, ["user_id", "year_text"])

    def as_near(side: str) -> Column:
        same = Window.partitionBy(f"{side}_export_id", f"{side}_row_no").orderBy("edits")
        return F.count(F.lit(1)).over(same.rangeBetween(Window.unboundedPreceding, Window.currentRow))

    clear = pairs.withColumns({"_current": as_near("current"), "_legacy": as_near("legacy")}).where("_current = 1 AND _legacy = 1")
    return clear.select("user_id", "current_export_id", "current_row_no", "legacy_export_id", "legacy_row_no", "title", "movie",
                        "edits", "legacy_year", "current_year")


def run_resolve_film_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return resolve_film_ids(t.vote_rows(), t.list_rows(), t.legacy_rows(), t.snapshot_films())

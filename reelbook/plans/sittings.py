"""When users were at work on their lists, and how long films stayed there.

``entry_sessions`` groups listings and ratings into sittings; a sitting with hundreds of
entries is a bulk move between sites, whose dates are no true add dates.
``watchlist_stays`` follows every film through a user's full watchlist snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.plans.loaders import TYPED, check_list_rows, check_vote_rows
from reelbook.sources.tables import Tables

#: Longest pause within a sitting.
PAUSE_MINUTES = 60


def typed_entries(vote_rows: DataFrame, list_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """``user_id, kind, at, title, year_text`` of each different listing and rating."""
    rated = check_vote_rows(vote_rows, export_files).where(F.col("outcome") == TYPED).select(
        "user_id", F.lit("rated").alias("kind"), F.col("rated_at").alias("at"), "title", "year_text")
    listed = check_list_rows(list_rows, export_files).where((F.col("outcome") == TYPED) & F.col("is_watchlist")).select(
        "user_id", F.lit("listed").alias("kind"), F.col("listed_at").alias("at"), "title", "year_text")
    return rated.unionByName(listed).distinct()


def entry_sessions(entries: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Longest runs of a user's entries of one kind with no pause of more than ``pause_minutes``.

    Entries are first joined into runs within each day.  Then only the ends of
    days are compared to see which runs go on, so no task has to sort all
    entries of a user.
    """
    who = ["user_id", "kind"]
    pause = F.expr(f"make_dt_interval(0, 0, {int(pause_minutes)})")
    times = entries.groupBy(*who, "at").agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.to_date("at"))
    in_day = Window.partitionBy(*who, "day").orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(in_day) > pause, F.lit(True))
    runs = (times.withColumn("_starts", starts.cast("int")).withColumn("run", F.sum("_starts").over(in_day))
            .groupBy(*who, "day", "run").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("n").alias("n")))
    days = runs.groupBy(*who, "day").agg(
        F.min("first").alias("day_first"), F.max("last").alias("day_last"), F.max("first").alias("last_run"), F.max("run").alias("runs"))
    by_day = Window.partitionBy(*who).orderBy("day")
    goes_on = F.coalesce(F.col("day_first") - F.lag("day_last").over(by_day) <= pause, F.lit(False))
    days = days.withColumn("goes_on", goes_on)
    # The last run of a day began that day, unless it is the only one and goes on from an earlier day.
    own = F.when((F.col("runs") > 1) | ~F.col("goes_on"), F.col("last_run"))
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_own", own).select(
        *who, "day", "goes_on", F.last("_own", ignorenulls=True).over(before).alias("begun"))
    started = F.when((F.col("run") == 1) & F.col("goes_on"), F.col("begun")).otherwise(F.col("first"))
    return runs.join(days, [*who, "day"]).groupBy(*who, started.alias("started_at")).agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("entries"))


def watchlist_stays(snapshots: DataFrame, films: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per longest run of consecutive snapshots that hold a film, and how it ended.

    A film that left was ``rated`` if a rating of the title and year it had on
    the list falls between the last snapshot that holds it and the next one, and
    else ``dropped``; a film on the user's latest snapshot is still ``listed``.
    """
    in_time = Window.partitionBy("user_id").orderBy("taken_at", "snapshot_id")
    ordered = snapshots.dropDuplicates(["snapshot_id"]).select(
        "user_id", "snapshot_id", "taken_at", F.row_number().over(in_time).alias("number"),
        F.lead("taken_at").over(in_time).alias("next_at"))
    held = films.dropDuplicates(["snapshot_id", "film_id"]).select("snapshot_id", "film_id", "title", "year_text").join(
        ordered, "snapshot_id")
    per_film = Window.partitionBy("user_id", "film_id").orderBy("number")
    # Within a run of consecutive snapshots, both numbers rise together.
    stays = held.withColumn("_run", F.col("number") - F.row_number().over(per_film)).groupBy("user_id", "film_id", "_run").agg(
        F.min_by("snapshot_id", "number").alias("first_snapshot_id"), F.min("taken_at").alias("first_at"),
        F.max("taken_at").alias("last_at"), F.count(F.lit(1)).alias("snapshots"), F.max_by("next_at", "number").alias("left_at"),
        F.collect_set(F.struct("title", "year_text")).alias("names"))
    left = stays.where(F.col("left_at").isNotNull()).select(
        "user_id", "first_snapshot_id", "film_id", "last_at", "left_at", F.explode("names").alias("name")).select("*", "name.*")
    rated = left.join(ratings.select("user_id", "title", "year_text", "rated_at"), ["user_id", "title", "year_text"]).where(
        F.col("rated_at").between(F.col("last_at"), F.col("left_at")))
    rated = rated.select("first_snapshot_id", "film_id", F.lit(True).alias("_rated")).distinct()
    outcome = F.when(F.col("left_at").isNull(), "listed").when(F.col("_rated"), "rated").otherwise("dropped")
    return stays.join(rated, ["first_snapshot_id", "film_id"], "left").select(
        "user_id", "film_id", "first_snapshot_id", "first_at", "last_at", "snapshots", "left_at", outcome.alias("outcome"))


def run_entry_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return entry_sessions(typed_entries(t.vote_rows(), t.list_rows(), t.export_files()))


def run_watchlist_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ratings = check_vote_rows(t.vote_rows(), t.export_files()).where(F.col("outcome") == TYPED)
    return watchlist_stays(t.list_snapshots(), t.snapshot_films(), ratings)

"""Reports over the ledger: backlog, bounds and as-of-year snapshots.

Every function takes a ledger (``user_id, added_year, title,
release_year, seen``) and returns a DataFrame; the ``run_*`` functions
build the ledger from the raw tables first.  Snapshots use today's
status for every past year: a film watched later is counted as seen from
its rating year, and its earlier wait on the list is not rebuilt.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.operators.ranking import positions_within, top_k
from reelbook.operators.snapshots import cumulative_counts, status_counts
from reelbook.plans.ledger import build_ledger, ledger_from_tables, normalize_ratings
from reelbook.sources.tables import Tables


def yearly_snapshots(ledger: DataFrame) -> DataFrame:
    """Per user and every year of the user's span: counts by release year as of that year's end."""
    return cumulative_counts(ledger, ("user_id",), ("release_year",))


def snapshot_as_of(ledger: DataFrame, as_of_year: int = 2022) -> DataFrame:
    """Counts by release year of rows added up to and including ``as_of_year``."""
    rows = ledger.where(F.col("added_year") <= F.lit(as_of_year))
    out = status_counts(rows, ["user_id", "release_year"])
    return out.select("user_id", F.lit(as_of_year).cast("int").alias("as_of_year"),
                      "release_year", "total", "seen", "unseen")


def backlog_by_added_year(ledger: DataFrame) -> DataFrame:
    """Seen and unseen rows per user and year of adding; not cumulative."""
    return status_counts(ledger, ["user_id", "added_year"])


def status_by_release_year(ledger: DataFrame) -> DataFrame:
    """Seen and unseen rows per user and release year, as of today."""
    return status_counts(ledger, ["user_id", "release_year"])


def report_bounds(ledger: DataFrame) -> DataFrame:
    """First and last add year and the oldest release year per user."""
    return ledger.groupBy("user_id").agg(
        F.min("added_year").alias("first_added_year"),
        F.max("added_year").alias("last_added_year"),
        F.min("release_year").alias("oldest_release_year"))


def unseen_value_counts(ledger: DataFrame) -> DataFrame:
    """Unseen films per release year, most frequent first within each user."""
    counts = (ledger.where(F.col("seen") == 0)
              .groupBy("user_id", "release_year").agg(F.count(F.lit(1)).alias("unseen")))
    return counts.orderBy("user_id", F.desc("unseen"), "release_year")


def snapshot_scale(ledger: DataFrame, current_year: int | None = None) -> DataFrame:
    """One chart scale per user: oldest release year, current year, tallest bar.

    Counts never fall as the cutoff rises, so the tallest bar of any
    snapshot is the largest per-release-year total of the whole ledger.
    """
    year = current_year if current_year is not None else datetime.date.today().year
    per_year = status_counts(ledger, ["user_id", "release_year"])
    return per_year.groupBy("user_id").agg(
        F.min("release_year").alias("oldest_release_year"),
        F.lit(year).cast("int").alias("current_year"),
        F.max("total").alias("max_total"))


def snapshot_series_long(ledger: DataFrame) -> DataFrame:
    """Yearly snapshots with one row per status ('seen', 'unseen') for stacked charts."""
    snaps = yearly_snapshots(ledger)
    long = snaps.unpivot(["user_id", "as_of_year", "release_year"], ["seen", "unseen"],
                         "status", "n")
    return long.select("user_id", "as_of_year", "release_year", "status", "n")


def year_spine(ledger: DataFrame) -> DataFrame:
    """Every year from each user's first to last add year, with rows added that year."""
    per_year = ledger.groupBy("user_id", "added_year").agg(F.count(F.lit(1)).alias("n"))
    nxt = F.lead("added_year").over(Window.partitionBy("user_id").orderBy("added_year"))
    gaps = per_year.withColumn("_next", nxt)
    spread = gaps.withColumn("year", F.explode(F.sequence(
        F.col("added_year"), F.coalesce(F.col("_next") - 1, F.col("added_year")))))
    rows_added = F.when(F.col("year") == F.col("added_year"), F.col("n")).otherwise(F.lit(0))
    return spread.select("user_id", F.col("year").cast("int").alias("year"),
                         rows_added.cast("long").alias("rows_added"))


def cumulative_status(ledger: DataFrame) -> DataFrame:
    """Seen and unseen totals per user as of each year of the user's span."""
    return cumulative_counts(ledger, ("user_id",), ())


def ledger_preview(ledger: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` rows of each user in title order (code point, nulls last)."""
    w = Window.partitionBy("user_id").orderBy(
        F.col("title").asc_nulls_last(), "added_year", "release_year", "seen")
    ranked = ledger.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)
    return ranked.select("user_id", "pos", "added_year", "title", "release_year", "seen")


def rating_snapshots(ratings: DataFrame) -> DataFrame:
    """Yearly snapshots over seen rows only."""
    return cumulative_counts(ratings, ("user_id",), ("release_year",))


def all_users_snapshots(ledger: DataFrame) -> DataFrame:
    """Site-wide snapshots: all users' rows by release year as of each year."""
    return cumulative_counts(ledger, (), ("release_year",))


def snapshot_deltas(ledger: DataFrame) -> DataFrame:
    """Per snapshot row, how much it grew since the year before."""
    snaps = cumulative_counts(ledger, ("user_id",), ("release_year",), with_deltas=True)
    return snaps.select("user_id", "as_of_year", "release_year",
                        "added", "seen_added", "unseen_added")


def _seen_and_unseen_films(ledger: DataFrame) -> DataFrame:
    rows = ledger.where(F.col("title").isNotNull())
    out = rows.groupBy("user_id", "title", "release_year").agg(
        F.sum(F.col("seen").cast("long")).alias("seen_rows"),
        F.sum((1 - F.col("seen")).cast("long")).alias("unseen_rows"),
        F.min(F.when(F.col("seen") == 1, F.col("added_year"))).alias("first_seen_year"),
        F.min(F.when(F.col("seen") == 0, F.col("added_year"))).alias("first_listed_year"))
    return out.where((F.col("seen_rows") > 0) & (F.col("unseen_rows") > 0))


def rated_and_listed(ledger: DataFrame) -> DataFrame:
    """Films a user's ledger counts both as seen and as unseen."""
    return _seen_and_unseen_films(ledger).select(
        "user_id", "title", "release_year", "seen_rows", "unseen_rows", "first_seen_year")


def watch_delay(ledger: DataFrame) -> DataFrame:
    """Years from first listing to first rating of films that are both listed and rated."""
    films = _seen_and_unseen_films(ledger)
    return films.select(
        "user_id", "title", "release_year",
        F.col("first_listed_year").alias("listed_year"),
        F.col("first_seen_year").alias("rated_year"),
        (F.col("first_seen_year") - F.col("first_listed_year")).cast("int").alias("delay"))


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Films a user rated more than once."""
    rows = ratings.where(F.col("title").isNotNull())
    out = rows.groupBy("user_id", "title", "release_year").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.min("added_year").alias("first_year"),
        F.max("added_year").alias("last_year"))
    return out.where(F.col("ratings") >= 2)


def backlog_age_profile(ledger: DataFrame) -> DataFrame:
    """Per user and year of the span, unseen films by years waited at that year's end."""
    per_year = ledger.groupBy("user_id", "added_year").agg(
        F.sum((1 - F.col("seen")).cast("long")).alias("unseen"))
    last = F.max("added_year").over(Window.partitionBy("user_id"))
    spans = per_year.withColumn("_last", last).where(F.col("unseen") > 0)
    spread = spans.withColumn("as_of_year",
                              F.explode(F.sequence(F.col("added_year"), F.col("_last"))))
    return spread.select(
        "user_id", F.col("as_of_year").cast("int").alias("as_of_year"),
        (F.col("as_of_year") - F.col("added_year")).cast("int").alias("age"),
        "unseen")


def top_backlog_users(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most unseen rows, ties by smaller user id."""
    per_user = status_counts(ledger, ["user_id"])
    best = top_k(per_user, k, [F.desc("unseen"), F.asc("user_id")])
    return best.select(F.col("rank").cast("int").alias("rank"), "user_id", "unseen", "total")


def approx_distinct_films(ledger: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct (title, release year) per add year, site-wide.

    HyperLogLog++ sketches merge across tasks; ``rsd=0.02`` keeps the
    error within 5 percent with about 95 percent probability.
    """
    film = F.when(F.col("title").isNotNull(), F.struct("title", "release_year"))
    unseen_film = F.when(F.col("seen") == 0, film)
    return ledger.groupBy("added_year").agg(
        F.approx_count_distinct(film, rsd).alias("films"),
        F.approx_count_distinct(unseen_film, rsd).alias("unseen_films"))


def activity_by_year(ledger: DataFrame) -> DataFrame:
    """Films rated and put on the watchlist per user and year."""
    out = status_counts(ledger, ["user_id", "added_year"])
    return out.select(
        "user_id", F.col("added_year").alias("year"),
        F.col("seen").alias("rated"), F.col("unseen").alias("listed"),
        (F.col("unseen") - F.col("seen")).alias("net_backlog"))


def ledger_by_release_year(ledger: DataFrame) -> DataFrame:
    """The ledger with each row's position in release-year order within its user."""
    ranked = positions_within(
        ledger, ["user_id"], ["release_year", "added_year"],
        [F.col("title").asc_nulls_last(), F.col("seen").asc()])
    return ranked.select("user_id", F.col("pos").cast("long").alias("pos"),
                         "added_year", "title", "release_year", "seen")


def backlog_age_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of unseen films' waiting time.

    Age is counted up to the last add year of the whole ledger.  The
    percentile sketches merge across tasks, so a huge user is fine.
    """
    unseen = ledger.where(F.col("seen") == 0)
    newest = ledger.select(F.max("added_year")).scalar()
    aged = unseen.withColumn("age", (newest - F.col("added_year")).cast("int"))
    out = aged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age", [0.5, 0.9], accuracy).alias("_q"))
    return out.select("user_id", "n", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"))


def most_wanted_films(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` films the most users have unseen, ties by title then release year."""
    rows = ledger.where((F.col("seen") == 0) & F.col("title").isNotNull())
    holders = rows.select("title", "release_year", "user_id").distinct()
    films = holders.groupBy("title", "release_year").agg(F.count(F.lit(1)).alias("users"))
    best = top_k(films, k, [F.desc("users"), F.asc("title"), F.asc("release_year")])
    return best.select(F.col("rank").cast("int").alias("rank"), "title", "release_year", "users")


# Jobs over the raw tables --------------------------------------------------

def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_from_tables(Tables(spark, tables_dir))


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_ratings(Tables(spark, tables_dir).vote_rows())


def run_yearly_snapshots(spark, tables_dir):
    return yearly_snapshots(_ledger(spark, tables_dir))


def run_snapshot_as_of(spark, tables_dir, as_of_year: int = 2022):
    return snapshot_as_of(_ledger(spark, tables_dir), as_of_year)


def run_backlog_by_added_year(spark, tables_dir):
    return backlog_by_added_year(_ledger(spark, tables_dir))


def run_report_bounds(spark, tables_dir):
    return report_bounds(_ledger(spark, tables_dir))


def run_status_by_release_year(spark, tables_dir):
    return status_by_release_year(_ledger(spark, tables_dir))


def run_unseen_value_counts(spark, tables_dir):
    return unseen_value_counts(_ledger(spark, tables_dir))


def run_snapshot_scale(spark, tables_dir, current_year: int | None = None):
    return snapshot_scale(_ledger(spark, tables_dir), current_year)


def run_snapshot_series_long(spark, tables_dir):
    return snapshot_series_long(_ledger(spark, tables_dir))


def run_year_spine(spark, tables_dir):
    return year_spine(_ledger(spark, tables_dir))


def run_cumulative_status(spark, tables_dir):
    return cumulative_status(_ledger(spark, tables_dir))


def run_ledger_preview(spark, tables_dir, n: int = 15):
    return ledger_preview(_ledger(spark, tables_dir), n)


def run_rating_snapshots(spark, tables_dir):
    return rating_snapshots(_ratings(spark, tables_dir))


def run_all_users_snapshots(spark, tables_dir):
    return all_users_snapshots(build_ledger(spark, tables_dir))


def run_snapshot_deltas(spark, tables_dir):
    return snapshot_deltas(_ledger(spark, tables_dir))


def run_rated_and_listed(spark, tables_dir):
    return rated_and_listed(_ledger(spark, tables_dir))


def run_watch_delay(spark, tables_dir):
    return watch_delay(_ledger(spark, tables_dir))


def run_duplicate_ratings(spark, tables_dir):
    return duplicate_ratings(_ratings(spark, tables_dir))


def run_backlog_age_profile(spark, tables_dir):
    return backlog_age_profile(_ledger(spark, tables_dir))


def run_top_backlog_users(spark, tables_dir, k: int = 10):
    return top_backlog_users(_ledger(spark, tables_dir), k)


def run_approx_distinct_films(spark, tables_dir):
    return approx_distinct_films(_ledger(spark, tables_dir))


def run_activity_by_year(spark, tables_dir):
    return activity_by_year(_ledger(spark, tables_dir))


def run_ledger_by_release_year(spark, tables_dir):
    return ledger_by_release_year(build_ledger(spark, tables_dir))


def run_backlog_age_quantiles(spark, tables_dir):
    return backlog_age_quantiles(build_ledger(spark, tables_dir))


def run_most_wanted_films(spark, tables_dir, k: int = 20):
    return most_wanted_films(_ledger(spark, tables_dir), k)

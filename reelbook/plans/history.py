"""How watchlists and ratings changed over time.

``historical_backlog_snapshots`` rebuilds each past year's backlog with the
status a film had then: a film waits on the list as unseen until the year
it is rated and counts as seen from then on.  ``list_file_overlap``
compares each list export with the same user's previous one.  ``rating_score_profile``
describes the scores a user gave in each year.

The jobs keep to the scale rules of the rest of the library: per-film and
per-file work is keyed on high-cardinality columns, per-user windows only
run over pre-aggregated rows (years, release years, files), and the
year-by-year spread reuses the snapshot trick of aggregating first and
exploding year ranges afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.functions import WATCHLIST_TITLE, site_time_year
from reelbook.plans.ledger import build_ledger, ledger_from_tables
from reelbook.sources.tables import Tables

# Rating scores on the current site are whole numbers from 1 to 10.
SCORES = range(1, 11)
SCORE_PATTERN = r"^(10|[1-9])\z"


def film_history(ledger: DataFrame) -> DataFrame:
    """One row per (user, title, release year): first year listed, first year rated, latest year.

    Rows without a title or without an add year cannot be placed as a film
    in time and are left out.
    """
    rows = ledger.where(F.col("title").isNotNull() & F.col("added_year").isNotNull())
    return rows.groupBy("user_id", "title", "release_year").agg(
        F.min(F.when(F.col("seen") == 0, F.col("added_year"))).alias("listed_year"),
        F.min(F.when(F.col("seen") == 1, F.col("added_year"))).alias("rated_year"),
        F.max("added_year").alias("latest_year"))


def historical_backlog_snapshots(ledger: DataFrame) -> DataFrame:
    """Per user, every year of the user's span and release year: films seen and unseen then.

    A listed film is unseen from its first listing year until the year
    before its first rating, and seen from the rating year on; a film rated
    without being listed before is seen from its rating year.  Each film
    counts once, however many ledger rows it has.  As in the yearly
    snapshots, a user's span runs from their first to their last add year.

    Each film becomes at most two status changes (start waiting, become
    seen) and a no-op mark at its latest year that stretches the span; the
    changes are summed per (user, release year, year) with
    map-side combine, and only those sums are spread over the following
    years, so the spread is bounded by users x release years x years.
    """
    films = film_history(ledger)
    waits = F.col("listed_year").isNotNull() & (
        F.col("rated_year").isNull() | (F.col("listed_year") < F.col("rated_year")))
    change = F.explode(F.array(
        F.struct(F.when(waits, F.col("listed_year")).alias("year"),
                 F.lit(1).alias("d_unseen"), F.lit(0).alias("d_seen")),
        F.struct(F.col("rated_year").alias("year"),
                 F.when(waits, F.lit(-1)).otherwise(F.lit(0)).alias("d_unseen"),
                 F.lit(1).alias("d_seen")),
        F.struct(F.col("latest_year").alias("year"),
                 F.lit(0).alias("d_unseen"), F.lit(0).alias("d_seen"))))
    changes = (films.select("user_id", "release_year", change.alias("c"))
               .where(F.col("c.year").isNotNull())
               .select("user_id", "release_year", "c.year", "c.d_unseen", "c.d_seen"))
    per_year = changes.groupBy("user_id", "release_year", "year").agg(
        F.sum("d_unseen").alias("d_unseen"), F.sum("d_seen").alias("d_seen"))
    per_year = per_year.withColumn(
        "last_year", F.max("year").over(Window.partitionBy("user_id")))
    spread = per_year.withColumn(
        "as_of_year", F.explode(F.sequence(F.col("year"), F.col("last_year"))))
    out = spread.groupBy("user_id", "as_of_year", "release_year").agg(
        F.sum("d_seen").cast("long").alias("seen"),
        F.sum("d_unseen").cast("long").alias("unseen"))
    return out.select("user_id", F.col("as_of_year").cast("int").alias("as_of_year"),
                      "release_year", (F.col("seen") + F.col("unseen")).alias("total"),
                      "seen", "unseen")


def list_files_in_order(export_files: DataFrame) -> DataFrame:
    """List export files with the previous and next file of the same user.

    Files are ordered by export time (missing times last), then id.  The
    window holds one row per file, so even a user with a large share of
    all rows sorts only their file list.
    """
    files = export_files.where(F.col("kind") == "lists").select(
        "export_id", "user_id", "exported_at")
    order = Window.partitionBy("user_id").orderBy(
        F.col("exported_at").asc_nulls_last(), F.col("export_id"))
    return files.select("*", F.lag("export_id").over(order).alias("prev_export_id"),
                        F.lead("export_id").over(order).alias("next_export_id"))


def watchlist_films_per_file(list_rows: DataFrame) -> DataFrame:
    """Distinct (title, year text) films on the watchlist of each list export file.

    Blank rows (no title or no year) are not films; repeated rows, repeated
    blocks and files loaded twice collapse to one film per file.
    """
    rows = list_rows.where((F.col("list_title") == F.lit(WATCHLIST_TITLE))
                           & F.col("title").isNotNull() & F.col("year_text").isNotNull())
    return rows.select("export_id", "title", "year_text").distinct()


def list_file_overlap(list_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Per list export file: its watchlist films, split by overlap with the previous file.

    A user's list files arrive as successive exports that may repeat a few
    rows at their boundary.  Each file is compared with the same user's
    previous list file: ``repeated`` films are in both, ``new_films`` only
    in this file, and ``not_repeated`` only in the previous one.  A user's
    first file has no previous file, so all its films are new.

    The comparison is one full outer join keyed on (file, title, year),
    with the previous file's films re-keyed to the file after it, so no
    per-user group is ever gathered in one task.
    """
    files = list_files_in_order(export_files)
    films = watchlist_films_per_file(list_rows)
    current = films.join(files.select("export_id"), "export_id").withColumn("_c", F.lit(1))
    previous = (films.join(files.select("export_id", "next_export_id")
                           .where(F.col("next_export_id").isNotNull()), "export_id")
                .select(F.col("next_export_id").alias("export_id"), "title", "year_text")
                .withColumn("_p", F.lit(1)))
    both = current.join(previous, ["export_id", "title", "year_text"], "full")
    counts = both.groupBy("export_id").agg(
        F.count("_c").alias("films"),
        F.count(F.when(F.col("_c").isNotNull() & F.col("_p").isNotNull(), 1)).alias("repeated"),
        F.count(F.when(F.col("_p").isNull(), 1)).alias("new_films"),
        F.count(F.when(F.col("_c").isNull(), 1)).alias("not_repeated"))
    out = files.join(counts, "export_id", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return out.select("user_id", "export_id", "exported_at", "prev_export_id", zero("films"),
                      zero("repeated"), zero("new_films"), zero("not_repeated"))


def scored_ratings(vote_rows: DataFrame) -> DataFrame:
    """One row per distinct rating (user, time, title, year text) with its year and score.

    Overlapping files repeat ratings; the copies collapse to one.  The
    score is a whole number from 1 to 10 or null; if copies disagree the
    higher valid score is kept.  Ratings without a title or a readable
    time are left out.
    """
    valid = F.when(F.col("score").rlike(SCORE_PATTERN), F.col("score").cast("int"))
    rows = vote_rows.where(F.col("title").isNotNull()).select(
        "user_id", "date_text", "title", "year_text", valid.alias("score"))
    ratings = rows.groupBy("user_id", "date_text", "title", "year_text").agg(
        F.max("score").alias("score"))
    return (ratings.withColumn("rated_year", site_time_year("date_text").cast("int"))
            .where(F.col("rated_year").isNotNull()))


def rating_score_profile(vote_rows: DataFrame) -> DataFrame:
    """Per user and rating year: ratings, scored ratings, mean score, its change, and counts per score.

    ``mean_change`` is the mean minus the mean of the user's previous
    rating year; it is null for the first year or when either mean is
    missing.  The per-user window runs over one row per year.
    """
    ratings = scored_ratings(vote_rows)
    per_score = [F.count(F.when(F.col("score") == s, 1)).alias(f"score_{s}") for s in SCORES]
    per_year = ratings.groupBy("user_id", "rated_year").agg(
        F.count(F.lit(1)).alias("ratings"), F.count("score").alias("scored"),
        F.avg("score").alias("mean_score"), *per_score)
    before = Window.partitionBy("user_id").orderBy("rated_year")
    change = F.col("mean_score") - F.lag("mean_score").over(before)
    return per_year.select("user_id", "rated_year", "ratings", "scored", "mean_score",
                           change.alias("mean_change"), *[f"score_{s}" for s in SCORES])


def run_historical_backlog_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return historical_backlog_snapshots(ledger_from_tables(Tables(spark, tables_dir)))


def run_list_file_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return list_file_overlap(t.list_rows(), t.export_files())


def run_rating_score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_score_profile(Tables(spark, tables_dir).vote_rows())



def list_churn(snapshots: DataFrame, films: DataFrame) -> DataFrame:
    """Films that entered or left each user's watchlist between consecutive full snapshots.

    Every snapshot's films are counted once for the pair that it ends and
    once for the pair that it begins; a film seen on one side only has
    changed.  Counting needs no join of two film lists, so a user with very
    long lists is spread over many tasks.
    """
    in_time = Window.partitionBy("user_id").orderBy("taken_at", "snapshot_id")
    pairs = (snapshots.dropDuplicates(["snapshot_id"])
             .select("user_id", F.col("snapshot_id").alias("from_snapshot_id"),
                     F.lead("snapshot_id").over(in_time).alias("to_snapshot_id"))
             .where(F.col("to_snapshot_id").isNotNull()))
    sides = pairs.select("*", F.explode(F.array(
        F.struct(F.col("from_snapshot_id").alias("snapshot_id"), F.lit("left").alias("change")),
        F.struct(F.col("to_snapshot_id").alias("snapshot_id"), F.lit("entered").alias("change")))).alias("side"))
    held = (films.dropDuplicates(["snapshot_id", "film_id"])
            .select("snapshot_id", "film_id", "title", "year_text")
            .join(sides.select("user_id", "from_snapshot_id", "to_snapshot_id", "side.*"), "snapshot_id"))
    return (held.groupBy("user_id", "from_snapshot_id", "to_snapshot_id", "film_id")
            .agg(F.count(F.lit(1)).alias("_sides"),
                 F.max(F.struct("change", "title", "year_text")).alias("_film"))
            .where(F.col("_sides") == 1)
            .select("user_id", "from_snapshot_id", "to_snapshot_id", "film_id", "_film.*"))


def watchlist_survival(ledger: DataFrame) -> DataFrame:
    """Per user and number of years, the share of watchlist films that still wait (Kaplan-Meier).

    Films not watched by the user's last year count as waiting until then.
    """
    last = ledger.groupBy("user_id").agg(F.max("added_year").alias("last_year"))
    named = ledger.where(F.col("title").isNotNull())
    films = named.groupBy("user_id", "title", "release_year").agg(
        F.min(F.when(F.col("seen") == 0, F.col("added_year"))).alias("listed_year"),
        F.array_sort(F.collect_set(F.when(F.col("seen") == 1, F.col("added_year")))).alias("rated"))
    films = films.where(F.col("listed_year").isNotNull()).withColumn(
        "watched_year", F.get(F.filter("rated", lambda y: y >= F.col("listed_year")), F.lit(0)))
    waits = films.join(last, "user_id").groupBy(
        "user_id", (F.coalesce("watched_year", "last_year") - F.col("listed_year")).alias("age")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("watched_year").alias("watched"))
    longest = waits.groupBy("user_id").agg(F.max("age").alias("longest"))
    ages = longest.select("user_id", F.explode(F.sequence(F.lit(0), F.col("longest"))).alias("age"))
    filled = ages.join(waits, ["user_id", "age"], "left").fillna(0, ["ended", "watched"])
    by_age = Window.partitionBy("user_id").orderBy("age")
    from_age = by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = filled.withColumn("at_risk", F.sum("ended").over(from_age))
    return at_risk.select("user_id", "age", "at_risk", "watched", F.product(
        1 - F.col("watched") / F.col("at_risk")).over(by_age).alias("unwatched_share"))


def run_list_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return list_churn(t.list_snapshots(), t.snapshot_films())


def run_watchlist_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over the ledger, written once because it is read for films and for each user's last year."""
    return watchlist_survival(build_ledger(spark, tables_dir))

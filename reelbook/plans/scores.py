"""The score a user would probably give to each film still unseen.

A score is the mean of all, plus how much the film is liked above the mean,
plus how much the user gives above what others gave to the same films.  Both
shifts are pulled towards zero where few ratings speak for them, so a film
or a user without any gets the plain mean.  Everything is sums per film and per
user, so the work spreads over the cluster and no group is gathered in one task.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions import digits_to_int, site_time
from reelbook.operators.ranking import positions_within
from reelbook.plans.ledger import build_ledger
from reelbook.session import work_path
from reelbook.sources.tables import Tables

FILM = ["title", "release_year"]
#: Ratings at the plain mean that every film and every user is given besides their own.
FILM_PULL, USER_PULL = 25, 10
#: Assumed mean where nobody has rated anything: the middle of the scale.
MIDDLE = 5.5

log = logging.getLogger(__name__)


@dataclass
class ScoreModel:
    mean: float
    films: DataFrame
    users: DataFrame


def scored_ratings(vote_rows: DataFrame) -> DataFrame:
    """Ratings with a whole score from 1 to 10, each once however many files repeat it."""
    rows = vote_rows.where(F.col("score").rlike(r"^([1-9]|10)\z")).select(
        "user_id", "date_text", "title", "year_text", "score").distinct()
    return rows.select("user_id", "title", digits_to_int("year_text").alias("release_year"),
                       site_time("date_text").alias("rated_at"), F.col("score").cast("double").alias("score"))


def fit_scores(ratings: DataFrame) -> ScoreModel:
    """Learn from ``user_id, title, release_year, score``."""
    mean = ratings.agg(F.avg("score")).first()[0]
    mean = MIDDLE if mean is None else mean
    films = (ratings.where(F.col("title").isNotNull() & F.col("release_year").isNotNull()).groupBy(*FILM)
             .agg((F.sum(F.col("score") - mean) / (F.count("score") + FILM_PULL)).alias("film_shift")))
    beyond = F.col("score") - mean - F.coalesce("film_shift", F.lit(0.0))
    users = ratings.join(films, FILM, "left").groupBy("user_id").agg(
        (F.sum(beyond) / (F.count("score") + USER_PULL)).alias("user_shift"))
    return ScoreModel(mean, films, users)


def predict_scores(films: DataFrame, model: ScoreModel) -> DataFrame:
    """Add ``predicted_score``, in hundredths from 1 to 10, to rows of ``user_id, title, release_year``."""
    shifted = films.join(model.films, FILM, "left").join(model.users, "user_id", "left")
    score = F.lit(model.mean) + F.coalesce("film_shift", F.lit(0.0)) + F.coalesce("user_shift", F.lit(0.0))
    return shifted.withColumn("predicted_score", F.round(F.greatest(F.least(score, F.lit(10.0)), F.lit(1.0)), 2)).drop(
        "film_shift", "user_shift")


def held_out_errors(ratings: DataFrame) -> DataFrame:
    """Mean absolute errors on the latest tenth of the ratings, learned from those before.

    One row: ``held_out``, ``model_error`` and ``mean_error``, the error of always saying the earlier mean.
    """
    second = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', rated_at)")
    timed = ratings.withColumn("_second", second)
    cut = timed.agg(F.percentile_approx("_second", 0.9, 10000)).first()[0] or 0
    model = fit_scores(timed.where(F.col("_second") <= cut))
    return predict_scores(timed.where(F.col("_second") > cut), model).agg(
        F.count("score").alias("held_out"),
        F.avg(F.abs(F.col("predicted_score") - F.col("score"))).alias("model_error"),
        F.avg(F.abs(F.lit(model.mean) - F.col("score"))).alias("mean_error"))


def unseen_films(ledger: DataFrame) -> DataFrame:
    """Films that a user has listed and never rated; those without a title are left out."""
    return (ledger.where(F.col("title").isNotNull()).groupBy("user_id", *FILM)
            .agg(F.max("seen").alias("_seen")).where("_seen = 0").drop("_seen"))


def rank_by_score(scored: DataFrame) -> DataFrame:
    """Each user's films from the highest score down; ties by title, then release year."""
    steps = scored.withColumns({"_below": -F.col("predicted_score"), "_letter": F.substring("title", 1, 1)})
    ranked = positions_within(steps, ["user_id"], ["_below", "_letter"],
                              [F.col("title"), F.col("release_year")], "rank")
    return ranked.select("user_id", *FILM, "predicted_score", F.col("rank").cast("int").alias("rank"))


def run_predicted_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank every user's unseen films; the errors on held-out ratings are logged and written beside the scores."""
    ratings = scored_ratings(Tables(spark, tables_dir).vote_rows())
    folder = work_path(spark, "predicted-scores")
    held_out_errors(ratings).write.parquet(f"{folder}/errors")
    errors = spark.read.parquet(f"{folder}/errors").first()
    log.info("held-out ratings: %s, mean absolute error %s, of the plain mean %s", *errors)
    films = unseen_films(build_ledger(spark, tables_dir))
    predict_scores(films, fit_scores(ratings)).write.parquet(f"{folder}/scores")
    return rank_by_score(spark.read.parquet(f"{folder}/scores"))

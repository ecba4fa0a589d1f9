"""What users' lists have in common: films listed together, and films to add next."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.plans.ledger import build_ledger, reconcile_watchlists
from reelbook.session import work_path
from reelbook.sources.tables import Tables

FILM = ["title", "release_year"]
#: Least users that list both films of a pair, also in hundredths of all users.
LEAST_USERS, LEAST_PERCENT = 2, 5
#: Films suggested to each user.
SUGGESTED = 20
#: Decades that users are grouped by; films before and after belong to the first and last.
DECADES = range(192, 203)
#: Users with average taste that every group is given besides its own.
AVERAGE_USERS = 200
#: How much less an addition counts for each year that has passed since.
FADING = 0.5

log = logging.getLogger(__name__)


def _keep(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def films_listed_together(listed: DataFrame, least_users: int = LEAST_USERS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Pairs of films that many users list both, and how much more often than by chance (``lift``).

    A pair is only as frequent as its rarer film, so films that too few users
    list are dropped before pairs are made.  The films left are at most 100 / ``least_percent`` times
    as many as a user lists on average, which also bounds the pairs of the user with the longest list.
    """
    held = _keep(listed.where(F.col("title").isNotNull()).select("user_id", *FILM).distinct(), "listed-films")
    users = held.select(F.count_distinct("user_id")).first()[0]
    enough = (F.col("users") >= least_users) & (100 * F.col("users") >= least_percent * users)
    films = held.groupBy(*FILM).agg(F.count(F.lit(1)).alias("users")).where(enough)
    films = _keep(films.withColumn("film", F.row_number().over(Window.orderBy(*FILM))), "frequent-films")
    lists = held.join(films, FILM).select("user_id", "film")
    both = lists.withColumnRenamed("film", "a").join(lists.withColumnRenamed("film", "b"), "user_id").where("a < b")
    pairs = both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("users")).where(enough)
    for side in ("a", "b"):
        pairs = pairs.join(films.select(F.col("film").alias(side), F.col("title").alias(f"title_{side}"),
                                        F.col("release_year").alias(f"release_year_{side}"), F.col("users").alias(f"users_{side}")), side)
    lift = F.col("users").cast("double") * users / (F.col("users_a") * F.col("users_b"))
    return pairs.select("title_a", "release_year_a", "title_b", "release_year_b", "users", lift.alias("lift"))


def _decade() -> Column:
    return F.greatest(F.least(F.floor(F.col("release_year") / 10), F.lit(DECADES[-1])), F.lit(DECADES[0])).cast("int")


def suggest_films(ledger: DataFrame, count: int = SUGGESTED, by_taste: bool = True) -> DataFrame:
    """For each user the ``count`` films most likely to join their ledger, of those that others hold.

    Users are grouped by the decade most of their films are from.  A film's
    chance in a group is the share of its users who added it, where earlier years count less, pulled
    towards the share of all users where the group is small.  Without ``by_taste`` all users are one
    group and all years count alike, so the most widely held films win.

    Each user gets as many of the group's best films as are needed to find ``count`` that
    are new, which follows from the ranks of the user's own films; nobody is compared with all films.
    """
    latest = F.coalesce(ledger.select(F.max("added_year")).scalar(), F.lit(0))
    weight = F.pow(F.lit(FADING), latest - F.max("added_year")) if by_taste else F.lit(1.0)
    held = _keep(ledger.where(F.col("title").isNotNull()).groupBy("user_id", *FILM).agg(weight.alias("weight")), "held-films")
    by_decade = held.groupBy("user_id", _decade().alias("decade")).agg(F.count(F.lit(1)).alias("films"))
    favourite = by_decade.groupBy("user_id").agg(F.max_by("decade", F.struct("films", "decade")).alias("taste"))
    tastes = ledger.select("user_id").distinct().join(favourite, "user_id", "left").select(
        "user_id", (F.coalesce("taste", F.lit(DECADES[-1])) if by_taste else F.lit(DECADES[-1])).alias("taste"))
    tastes = _keep(tastes, "user-tastes")

    users = tastes.count()
    groups = tastes.groupBy("taste").agg(F.count(F.lit(1)).alias("group"))
    own = held.join(tastes, "user_id").groupBy("taste", *FILM).agg(F.sum("weight").alias("own"))
    films = own.groupBy(*FILM).agg(F.sum("own").alias("holders")).withColumn(
        "taste", F.explode(F.array(*[F.lit(d) for d in (DECADES if by_taste else DECADES[-1:])])))
    chance = (F.coalesce("own", F.lit(0.0)) + AVERAGE_USERS * F.col("holders") / users) / (F.col("group") + AVERAGE_USERS)
    likeliest = Window.partitionBy("taste").orderBy(F.desc("chance"), F.desc("holders"), *FILM)
    ranked = films.join(groups, "taste").join(own, ["taste", *FILM], "left").withColumn("chance", chance)
    ranked = _keep(ranked.select("taste", *FILM, F.row_number().over(likeliest).alias("place")), "ranked-films")

    # The k-th of a user's own films, by place, comes before the last suggestion if fewer than count others precede it.
    mine = held.join(tastes, "user_id").join(ranked, ["taste", *FILM]).select("user_id", *FILM, "place")
    nth = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    skipped = mine.withColumn("_nth", nth).where(F.col("place") - F.col("_nth") < count).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("skipped"))
    places = tastes.join(skipped, "user_id", "left").select(
        "user_id", "taste", F.explode(F.sequence(F.lit(1), F.lit(count) + F.coalesce("skipped", F.lit(0)).cast("int"))).alias("place"))
    new = places.join(ranked, ["taste", "place"]).join(held, ["user_id", *FILM], "left_anti")
    return new.select("user_id", F.row_number().over(Window.partitionBy("user_id").orderBy("place")).alias("rank"), *FILM)


def held_out_hits(ledger: DataFrame, count: int = SUGGESTED) -> DataFrame:
    """How many suggestions joined their users' ledgers in the latest year, learned from the years before.

    One row: ``year``, ``hits``, and ``popular_hits`` when everyone is given the most widely held films.
    """
    year = ledger.agg(F.max("added_year")).first()[0]
    before = ledger.where(F.col("added_year") < F.lit(year))
    joined = ledger.where(F.col("added_year") == F.lit(year)).select("user_id", *FILM).distinct()
    hits = [suggest_films(before, count, by_taste).join(joined, ["user_id", *FILM], "left_semi").count() for by_taste in (True, False)]
    return ledger.sparkSession.createDataFrame([(year, *hits)], "year int, hits long, popular_hits long")


def run_films_listed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return films_listed_together(reconcile_watchlists(t.list_rows(), t.legacy_rows(), t.export_files()))


def run_film_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty films for every user; the hits in the held-out year are logged and written beside them."""
    ledger = build_ledger(spark, tables_dir)
    hits = _keep(held_out_hits(ledger), "suggestion-hits").first()
    log.info("films suggested for %s that joined ledgers: %s, of the most widely held films: %s", *hits)
    return suggest_films(ledger)

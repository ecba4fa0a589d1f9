"""How likely a user is to rate a film on the watchlist within the next year.

The model is a discrete-time hazard model learned from the ledger.  A
film listed in year L and first rated in year R (or never) is "pending"
in every year y from L up to R; each (film, y) is one example whose label
is whether the film was rated during y.  Features are known at the start
of y only, so nothing leaks from the future:

* ``fresh``: 1 in the year of listing (most ratings of listed films come then);
* ``waited``: y - L, years on the list so far;
* ``film_age``: y - release year;
* the user's ratings and listings in years before y (log scale);
* how many users rated the film in years before y (log scale).

A logistic regression (Spark ML, trained in parallel) is fit on every
year up to the ledger's last year; each film still pending is then scored
for the following year.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.plans.ledger import build_ledger
from reelbook.session import work_path

FEATURES = ["fresh", "waited", "film_age", "user_ratings", "user_listings", "film_raters"]
FILM = ["user_id", "title", "release_year"]


def pending_examples(ledger: DataFrame, last_year: int | None = None) -> DataFrame:
    """One row per film and year it was pending, with features and label.

    Years run up to ``last_year + 1``; rows of that year are the films
    still pending now (label null).
    """
    if last_year is None:
        last_year = ledger.where(F.col("title").isNotNull()).select(F.max("added_year")).scalar()
    return yearly_examples(pending_films(ledger), last_year)


def pending_films(ledger: DataFrame) -> DataFrame:
    """One row per listed film: when it was listed and first rated after that, and the yearly counts of its user and of its raters.

    All joins happen here, where a film is one row and not yet one for each year.
    """
    rows = ledger.where(F.col("title").isNotNull())
    listed = (rows.where(F.col("seen") == 0).groupBy(*FILM)
              .agg(F.min("added_year").alias("listed_year")))
    ratings = (rows.where(F.col("seen") == 1).groupBy(*FILM, "added_year").agg(F.lit(1).alias("_r"))
               .withColumnRenamed("added_year", "rated"))
    first_rating = (listed.join(ratings, FILM, "left")
                    .groupBy(*FILM, "listed_year")
                    .agg(F.min(F.when(F.col("rated") >= F.col("listed_year"), F.col("rated")))
                         .alias("rated_year")))
    by_user = ledger.groupBy("user_id", "added_year").agg(
        F.sum(F.col("seen").cast("long")).alias("seen"), F.sum((1 - F.col("seen")).cast("long")).alias("unseen"))
    by_film = rows.where(F.col("seen") == 1).groupBy("title", "release_year", "added_year").agg(
        F.count_distinct("user_id").alias("raters"))
    return (first_rating.join(_years(by_film, ["title", "release_year"], "film_years"), ["title", "release_year"], "left")
            .join(_years(by_user, ["user_id"], "user_years"), "user_id", "left"))


def _years(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per key, a list of its years' counts."""
    years = F.struct(*[c for c in counts.columns if c not in keys])
    return counts.groupBy(*keys).agg(F.collect_list(years).alias(name))


def _before(years: str, count: str) -> Column:
    """Sum of a count over the listed years before ``year``, on a log scale."""
    earlier = F.filter(years, lambda y: y["added_year"] < F.col("year"))
    total = F.aggregate(earlier, F.lit(0).cast("long"), lambda sum_, y: sum_ + y[count])
    return F.log1p(F.coalesce(total, F.lit(0)).cast("double"))


def yearly_examples(films: DataFrame, last_year: int | Column) -> DataFrame:
    """The rows of :func:`pending_films` for every year in which they were pending, with features and label."""
    last = last_year if isinstance(last_year, Column) else F.lit(last_year)
    years = films.withColumn("year", F.explode(F.sequence(F.col("listed_year"), F.coalesce(F.col("rated_year"), last + 1))))
    label = F.when(F.col("year") <= last, (F.col("year") == F.coalesce(F.col("rated_year"), F.lit(-1))).cast("double"))
    return years.select(
        *FILM, "listed_year", "year", label.alias("label"),
        (F.col("year") == F.col("listed_year")).cast("double").alias("fresh"),
        (F.col("year") - F.col("listed_year")).cast("double").alias("waited"),
        F.least(F.greatest(F.col("year") - F.col("release_year"), F.lit(0)), F.lit(150)).cast("double").alias("film_age"),
        _before("user_years", "seen").alias("user_ratings"), _before("user_years", "unseen").alias("user_listings"),
        _before("film_years", "raters").alias("film_raters"))


def fit_model(examples: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[assembler, lr]).fit(examples)


def score(model, examples: DataFrame) -> DataFrame:
    scored = model.transform(examples)
    return scored.withColumn("score", vector_to_array("probability")[1])


def watch_likelihood(ledger: DataFrame) -> DataFrame:
    """Every film still pending on a watchlist, with its chance of a rating next year; no films give no rows.

    The films are written once; learning and scoring both read them from there.
    """
    # An empty ledger has no year and no films; any year will do.
    last_year = F.coalesce(ledger.select(F.max("added_year")).scalar(), F.lit(0))
    films, path = pending_films(ledger), work_path(ledger.sparkSession, "pending-films")
    films.write.parquet(path)
    examples = yearly_examples(ledger.sparkSession.read.schema(films.schema).parquet(path), last_year)
    pending = examples.where(F.col("label").isNull())
    learned = examples.where(F.col("label").isNotNull())
    out = pending.withColumn("score", F.lit(0.0)) if learned.isEmpty() else score(fit_model(learned), pending)
    return out.select(*FILM, "listed_year", F.col("year").cast("int").alias("score_year"),
                      F.col("score").alias("likelihood"))


def run_watch_likelihood(spark, tables_dir):
    return watch_likelihood(build_ledger(spark, tables_dir))

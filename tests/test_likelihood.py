"""The watch likelihood model: held-out films, held-out later years, and whom it scores."""

import math
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from reelbook.plans.likelihood import fit_model, pending_examples, pending_films, score, watch_likelihood, yearly_examples
from reelbook.plans.ledger import ledger_from_tables
from reelbook.sources.tables import Tables


def test_held_out_auc(spark, sf001):
    ledger = ledger_from_tables(Tables(spark, sf001)).cache()
    examples = pending_examples(ledger).where(F.col("label").isNotNull()).cache()
    fold = F.abs(F.xxhash64("user_id", "title", "release_year")) % 5
    model = fit_model(examples.where(fold != 0))
    held_out = model.transform(examples.where(fold == 0))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(held_out)
    assert auc > 0.55


def test_later_years_beat_the_base_rate(spark):
    # Made-up ledger: half of the users watch most films in the year they list them, the others few.
    rng, rows = random.Random(3), []
    for user in range(60):
        for film in range(60):
            listed = rng.randrange(2008, 2020)
            rows.append((user, listed, f"{user}-{film}", 2000, 0))
            for year in range(listed, 2020):
                if rng.random() < ((0.7 if year == listed else 0.1) if user % 2 else 0.04):
                    rows.append((user, year, f"{user}-{film}", 2000, 1))
                    break
    ledger = spark.createDataFrame(rows, "user_id bigint, added_year int, title string, release_year int, seen int")
    examples = pending_examples(ledger).where(F.col("label").isNotNull()).cache()
    earlier, later = examples.where("year < 2017"), examples.where("year >= 2017")
    rate = earlier.agg(F.avg("label")).first()[0]

    def loss(chance):
        return -F.avg(F.when(F.col("label") == 1, F.log(chance)).otherwise(F.log(1 - chance)))

    ours, base = score(fit_model(earlier), later).agg(loss(F.col("score")), loss(F.lit(rate))).first()
    assert ours < 0.95 * base


def test_scores_every_pending_film_once(spark, sf001):
    ledger = ledger_from_tables(Tables(spark, sf001)).cache()
    scored = watch_likelihood(ledger)
    assert scored.where((F.col("likelihood") < 0) | (F.col("likelihood") > 1)).count() == 0
    keys = scored.select("user_id", "title", "release_year")
    assert keys.count() == keys.distinct().count()
    unseen = ledger.where((F.col("seen") == 0) & F.col("title").isNotNull()) \
        .select("user_id", "title", "release_year").distinct()
    assert keys.join(unseen, ["user_id", "title", "release_year"], "left_anti").count() == 0


def test_years_are_added_without_moving_rows_again(spark, tmp_path, capsys):
    # Made-up ledger: film A is listed in 2010 and rated in 2012, film B was rated by another user in 2010.
    ledger = spark.createDataFrame([(1, 2010, "A", 2000, 0), (1, 2012, "A", 2000, 1), (1, 2011, "B", 2001, 0), (2, 2010, "B", 2001, 1)],
                                   "user_id bigint, added_year int, title string, release_year int, seen int")
    pending_films(ledger).write.parquet(str(tmp_path / "films"))
    examples = yearly_examples(spark.read.parquet(str(tmp_path / "films")), 2012)
    examples.explain()
    assert "Exchange" not in capsys.readouterr().out
    found = {(r.title, r.year): (r.label, *[round(math.expm1(x)) for x in (r.user_ratings, r.user_listings, r.film_raters)])
             for r in examples.collect()}
    assert found == {("A", 2010): (0, 0, 0, 0), ("A", 2011): (0, 0, 1, 0), ("A", 2012): (1, 0, 2, 0),
                     ("B", 2011): (0, 0, 1, 1), ("B", 2012): (0, 0, 2, 1), ("B", 2013): (None, 1, 2, 1)}

"""Predicted scores: what they follow, whom they cover, and their error on later ratings."""

import random

import pytest

from reelbook.plans.ledger import build_ledger
from reelbook.plans.scores import (
    MIDDLE,
    fit_scores,
    held_out_errors,
    predict_scores,
    rank_by_score,
    run_predicted_scores,
    scored_ratings,
)
from reelbook.sources.tables import Tables

from tests.fixtures import VOTES_SCHEMA


def _votes(spark, users=40, films=30):
    """Made-up ratings: later films are better liked, and odd users give two points more."""
    rng = random.Random(5)
    rows = []
    for u in range(users):
        for f in rng.sample(range(films), 20):
            score = min(10, max(1, round(2 + f / 6 + 2 * (u % 2) + rng.gauss(0, 0.7))))
            rows.append((1, u, len(rows), f"20{rng.randrange(10, 22)}-01-02 03:04:05", f"f{f:02d}", "1999", str(score)))
    return spark.createDataFrame(rows, VOTES_SCHEMA)


def test_scores_follow_film_and_user(spark):
    ratings = scored_ratings(_votes(spark)).cache()
    asked = spark.createDataFrame([(u, t, 1999) for u in (0, 1, 99) for t in ("f02", "f28", "unknown")],
                                  "user_id bigint, title string, release_year int")
    got = {(r.user_id, r.title): r.predicted_score for r in predict_scores(asked, fit_scores(ratings)).collect()}
    assert len(got) == 9
    assert all(got[u, "f28"] > got[u, "unknown"] > got[u, "f02"] for u in (0, 1, 99))
    assert all(got[1, t] > got[99, t] > got[0, t] for t in ("f02", "f28", "unknown"))
    errors = held_out_errors(ratings).first()
    assert errors.held_out > 0 and errors.model_error < 0.8 * errors.mean_error


def test_only_whole_scores_teach(spark):
    rows = [(1, 7, i, "2020-01-02 03:04:05", "A", "1999", s)
            for i, s in enumerate(["7", "7", "0", "11", " 7", "7\n", "", None, "x"])]
    ratings = scored_ratings(spark.createDataFrame(rows, VOTES_SCHEMA))
    assert [r.score for r in ratings.collect()] == [7.0]
    assert fit_scores(ratings.where("false")).mean == MIDDLE


def test_ranks_break_ties_by_title_then_year(spark):
    rows = [(1, "б", 2000, 5.0), (1, "а", 2001, 5.0), (1, "а", 2000, 5.0), (1, "", 2000, 5.0), (1, "я", 2000, 9.0),
            (2, "а", 2000, 1.0)]
    df = spark.createDataFrame(rows, "user_id bigint, title string, release_year int, predicted_score double")
    got = {(r.user_id, r.title, r.release_year): r["rank"] for r in rank_by_score(df).collect()}
    assert got == {(1, "я", 2000): 1, (1, "", 2000): 2, (1, "а", 2000): 3, (1, "а", 2001): 4, (1, "б", 2000): 5,
                   (2, "а", 2000): 1}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_covers_every_unseen_film(spark, tables, request):
    tables = request.getfixturevalue(tables)
    rows = run_predicted_scores(spark, tables).collect()
    ledger = build_ledger(spark, tables).where("title IS NOT NULL").collect()
    seen = {(r.user_id, r.title, r.release_year) for r in ledger if r.seen}
    listed = {(r.user_id, r.title, r.release_year) for r in ledger if not r.seen}
    assert sorted((r.user_id, r.title, r.release_year) for r in rows) == sorted(listed - seen)
    assert all(1 <= r.predicted_score <= 10 for r in rows)
    for user in {r.user_id for r in rows}:
        own = sorted((r for r in rows if r.user_id == user), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        order = [(-r.predicted_score, r.title.encode(), r.release_year) for r in own]
        assert order == sorted(order)
    errors = held_out_errors(scored_ratings(Tables(spark, tables).vote_rows())).first()
    assert errors.model_error <= 1.05 * errors.mean_error

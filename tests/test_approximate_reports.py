"""Reports made from sketches against exact counts over the same ledger."""

import pytest

from reelbook.plans.ledger import build_ledger
from reelbook.plans.reports import approx_distinct_films, backlog_age_quantiles


@pytest.fixture(scope="module")
def ledger(spark, sf001):
    return build_ledger(spark, sf001)


def test_distinct_films_are_close(ledger):
    rows = ledger.collect()
    found = approx_distinct_films(ledger).collect()
    assert {r.added_year for r in found} == {r.added_year for r in rows}
    for r in found:
        own = [x for x in rows if x.added_year == r.added_year and x.title is not None]
        films = {(x.title, x.release_year) for x in own}
        unseen = {(x.title, x.release_year) for x in own if x.seen == 0}
        assert r.films == pytest.approx(len(films), rel=0.07, abs=2)
        assert r.unseen_films == pytest.approx(len(unseen), rel=0.07, abs=2)


def test_age_quantiles_match_sorted_ages(ledger):
    rows = ledger.collect()
    newest = max(r.added_year for r in rows)
    ages: dict = {}
    for r in rows:
        if r.seen == 0:
            ages.setdefault(r.user_id, []).append(newest - r.added_year)
    found = {r.user_id: r for r in backlog_age_quantiles(ledger).collect()}
    assert found.keys() == ages.keys()
    for user, own in ages.items():
        own.sort()
        assert found[user].n == len(own)
        for value, share in ((found[user].p50, 0.5), (found[user].p90, 0.9)):
            below, upto = sum(a < value for a in own), sum(a <= value for a in own)
            assert below <= share * len(own) + 1 and upto >= share * len(own) - 1

"""The worked example: ledger, backlog and snapshots of one user, by hand."""

from collections import Counter

from pyspark.sql import functions as F

from reelbook.plans import reports
from reelbook.plans.ledger import normalize_ratings, reconcile_watchlists, stack_ledger

from tests.fixtures import GOLDEN_BACKLOG, GOLDEN_LEDGER, GOLDEN_SNAPSHOTS, golden


def _ledger(spark, user=7, id_base=0):
    files, votes, lists, legacy = golden(spark, user, id_base)
    return stack_ledger(normalize_ratings(votes), reconcile_watchlists(lists, legacy, files))


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_golden_ledger(spark):
    ledger = _ledger(spark)
    assert _rows(ledger, ["added_year", "title", "release_year", "seen"]) == Counter(GOLDEN_LEDGER)


def test_golden_backlog(spark):
    backlog = reports.backlog_by_added_year(_ledger(spark))
    assert _rows(backlog, ["added_year", "total", "seen", "unseen"]) == Counter(GOLDEN_BACKLOG)


def test_golden_snapshots(spark):
    snaps = reports.yearly_snapshots(_ledger(spark))
    got = _rows(snaps, ["as_of_year", "release_year", "total", "seen", "unseen"])
    assert got == Counter(GOLDEN_SNAPSHOTS)


def test_golden_bounds_and_scale(spark):
    ledger = _ledger(spark)
    b = reports.report_bounds(ledger).first()
    assert (b.first_added_year, b.last_added_year, b.oldest_release_year) == (2018, 2021, 1999)
    s = reports.snapshot_scale(ledger, current_year=2030).first()
    assert (s.oldest_release_year, s.current_year, s.max_total) == (1999, 2030, 3)


def test_two_users_do_not_mix(spark):
    one = _ledger(spark, 7, 0)
    two = _ledger(spark, 8, 100)
    both = one.unionByName(two)
    snaps = reports.yearly_snapshots(both)
    for user in (7, 8):
        got = _rows(snaps.where(F.col("user_id") == user),
                    ["as_of_year", "release_year", "total", "seen", "unseen"])
        assert got == Counter(GOLDEN_SNAPSHOTS)


def test_null_watchlist_date_only_drops_that_row(spark):
    files, votes, lists, legacy = golden(spark)
    # A watchlist row with no date that has no old-site match cannot be placed in time.
    extra = spark.createDataFrame(
        [(2, 7, 7, "Буду смотреть", None, "Без даты", "2001")], lists.schema)
    unseen = reconcile_watchlists(lists.unionByName(extra), legacy, files)
    assert unseen.where(F.col("title") == "Без даты").count() == 0
    assert unseen.count() == 6


def test_single_account_needs_no_user_column(spark, odd):
    """All files of all users, taken as one account, give what one user with those files would get."""
    from reelbook.plans.ledger import run_single_account_ledger, normalize_ratings, reconcile_watchlists
    from reelbook.sources.tables import Tables
    from pyspark.sql import functions as F

    t = Tables(spark, odd)
    votes, lists, legacy, files = (x.withColumn("user_id", F.lit(1)) for x in (
        t.vote_rows(), t.list_rows(), t.legacy_rows(), t.export_files()))
    one = normalize_ratings(votes).unionByName(reconcile_watchlists(lists, legacy, files)).drop("user_id")
    single = run_single_account_ledger(spark, odd)
    assert single.columns == ["added_year", "title", "release_year", "seen"]
    assert single.count() > 0
    assert single.exceptAll(one).count() == 0 and one.exceptAll(single).count() == 0

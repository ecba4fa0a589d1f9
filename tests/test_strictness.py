"""Bad input is refused or set aside, never bound to the wrong column or silently dropped.

All rows here are made up for the tests.
"""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelbook.functions import WATCHLIST_TITLE, digits_to_int, dotted_date_year, site_time_year, year_range_midpoint
from reelbook.plans import loaders
from reelbook.plans.ledger import normalize_ratings, reconcile_watchlists, write_user_table
from reelbook.sources.saved_pages import read_saved_pages
from tests.fixtures import LEGACY_SCHEMA, LISTS_SCHEMA, golden


def _tmp():
    return tempfile.mkdtemp(prefix="reelbook-strict-")


def test_bad_date_fails_on_series_rows_and_unused_columns(spark):
    schema = "user_id long, date_text string, title string, year_text string"
    series = spark.createDataFrame([(1, "not a date", "T", "2010-2015")], schema)
    film = spark.createDataFrame([(1, "not a date", "T", "2010")], schema)
    for rows in (normalize_ratings(series), normalize_ratings(film).select("release_year")):
        with pytest.raises(PySparkException, match="unparseable"):
            rows.collect()
    good = spark.createDataFrame([(1, "2020-01-02 03:04:05", "T", "2010-2015"), (1, None, "T", "2010")], schema)
    assert [tuple(r) for r in normalize_ratings(good).collect()] == [(1, None, "T", 2010, 1)]


@pytest.mark.parametrize("side, row", [
    ("legacy", ("Сага", "not a date", "2010-2015")), ("legacy", ("Фильм", "31.02.2018", "2010")), ("legacy", (None, "not a date", None)),
    ("current", (None, "not a date", "0")), ("current", ("Сага", "not a date", "2010-2015")), ("current", ("Фильм", "", "2010"))])
def test_bad_date_of_a_dropped_watchlist_row_fails(spark, side, row):
    title, date, year = row
    lists = spark.createDataFrame([(2, 7, 0, WATCHLIST_TITLE, date, title, year)] if side == "current" else [], LISTS_SCHEMA)
    legacy = spark.createDataFrame([(3, 7, 0, title, date, year, None, "1")] if side == "legacy" else [], LEGACY_SCHEMA)
    with pytest.raises(PySparkException, match="unparseable"):
        reconcile_watchlists(lists, legacy, golden(spark)[0]).collect()


def test_trailing_line_break_is_no_number_and_no_date(spark):
    row = spark.createDataFrame([("2005\n", "2020-01-02 03:04:05\n", "5.2.2018\n", "2010-2015\n")],
                                "y string, t string, d string, r string")
    assert tuple(row.select(digits_to_int("y"), site_time_year("t"), dotted_date_year("d"),
                            year_range_midpoint("r")).first()) == (None,) * 4


def test_clean_rerun_leaves_no_old_quarantine(spark):
    path = os.path.join(_tmp(), "rows")
    rows = spark.createDataFrame([(1, "typed"), (2, "quarantined")], "id long, outcome string")
    loaders._write_outcomes(rows, path)
    loaders._write_outcomes(rows.where("id = 1"), path)
    assert spark.read.parquet(path).count() == 1


def test_owner_comes_from_below_the_folder(spark):
    folder = os.path.join(_tmp(), "user1", "saved")
    os.makedirs(os.path.join(folder, "user=17"))
    with open(os.path.join(folder, "user=17", "page.html"), "w") as f:
        f.write("<html></html>")
    assert read_saved_pages(spark, folder).first()["user_id"] == 17


def test_large_bucket_is_written_by_several_tasks(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    path = os.path.join(_tmp(), "ledger")
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(60_000).select(F.lit(42).alias("user_id"), F.sha1(F.col("id").cast("string")).alias("title"))
        write_user_table(rows.repartition(8), path)
    finally:
        spark.conf.set(size, before)
    files = spark.read.parquet(path).select(F.input_file_name()).distinct().count()
    assert files > 4

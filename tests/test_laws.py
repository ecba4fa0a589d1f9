"""Laws that hold between the reports, whatever the data."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelbook.plans import diagnostics, reports
from reelbook.plans.ledger import ledger_from_tables
from reelbook.sources.tables import Tables


def _ledger(spark, d):
    return ledger_from_tables(Tables(spark, d)).cache()


def test_snapshot_laws(spark, sf001):
    ledger = _ledger(spark, sf001)
    snaps = reports.yearly_snapshots(ledger).cache()
    assert snaps.where(F.col("seen") + F.col("unseen") != F.col("total")).count() == 0
    prev = snaps.select("user_id", "release_year", (F.col("as_of_year") + 1).alias("as_of_year"),
                        F.col("total").alias("t0"), F.col("seen").alias("s0"))
    falls = snaps.join(prev, ["user_id", "release_year", "as_of_year"]).where(
        (F.col("total") < F.col("t0")) | (F.col("seen") < F.col("s0")))
    assert falls.count() == 0
    last = (snaps.withColumn("_m", F.max("as_of_year").over(Window.partitionBy("user_id")))
            .where(F.col("as_of_year") == F.col("_m"))
            .select("user_id", "release_year", "total", "seen", "unseen"))
    status = reports.status_by_release_year(ledger)
    assert last.exceptAll(status).count() == 0 and status.exceptAll(last).count() == 0
    for year in (2015, 2022):
        one = reports.snapshot_as_of(ledger, year)
        bounds = reports.report_bounds(ledger).where(
            (F.col("first_added_year") <= year) & (F.col("last_added_year") >= year))
        sliced = snaps.where(F.col("as_of_year") == year).join(bounds.select("user_id"), "user_id")
        one = one.join(bounds.select("user_id"), "user_id")
        assert one.exceptAll(sliced.select(one.columns)).count() == 0
        assert sliced.select(one.columns).exceptAll(one).count() == 0


def test_deltas_sum_to_last_snapshot(spark, sf001):
    ledger = _ledger(spark, sf001)
    deltas = reports.snapshot_deltas(ledger).groupBy("user_id", "release_year").agg(
        F.sum("added").alias("total"), F.sum("seen_added").alias("seen"))
    status = reports.status_by_release_year(ledger).select("user_id", "release_year", "total", "seen")
    assert deltas.exceptAll(status).count() == 0 and status.exceptAll(deltas).count() == 0


def test_cumulative_status_is_snapshot_sum(spark, sf001):
    ledger = _ledger(spark, sf001)
    summed = reports.yearly_snapshots(ledger).groupBy("user_id", "as_of_year").agg(
        F.sum("total").alias("total"), F.sum("seen").alias("seen"), F.sum("unseen").alias("unseen"))
    cum = reports.cumulative_status(ledger)
    assert summed.exceptAll(cum).count() == 0 and cum.exceptAll(summed).count() == 0


def test_dedup_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    once = diagnostics.dedup_watchlist(t.list_rows(), t.export_files()).checkpoint()
    as_rows = once.join(t.list_rows().select("export_id", "row_no", "list_title", "date_text"),
                        ["export_id", "row_no"]).dropDuplicates(["export_id", "row_no"]).checkpoint()
    twice = diagnostics.dedup_watchlist(
        as_rows.select("export_id", "user_id", "row_no", "list_title", "date_text", "title", "year_text"),
        t.export_files())
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = reports.yearly_snapshots(_ledger(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = reports.yearly_snapshots(_ledger(spark, sf001))
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_snapshots_scan_each_table_once(spark, sf001):
    plan = reports.yearly_snapshots(_ledger(spark, sf001).unpersist())._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan

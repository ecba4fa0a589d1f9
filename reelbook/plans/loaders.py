"""Typing and validation of the raw export rows, and checks per export file.

Loaders write one table per export kind, partitioned by ``outcome``:
``typed`` rows with parsed times and numbers, and ``quarantined`` rows
with the raw text and a ``reason``.  Both come out of a single pass over
the input.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelbook.functions import (
    WATCHLIST_TITLE,
    digits_to_int,
    dotted_date,
    site_time,
    year_range_midpoint,
)
from reelbook.operators.watchlist import distinct_rows
from reelbook.session import work_path
from reelbook.sources.tables import Tables

TYPED = "typed"
QUARANTINED = "quarantined"


def _known_files(export_files: DataFrame, kind: str) -> DataFrame:
    return (export_files.where(F.col("kind") == kind)
            .select("export_id", F.lit(True).alias("_known")))


def _write_outcomes(df: DataFrame, path: str) -> DataFrame:
    """Write both outcomes and return the table, which is empty if there were no rows."""
    # Both outcomes are replaced, so rows set aside by an earlier run do not stay when this one has none.
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("outcome").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


VOTE_COLUMNS = ["export_id", "user_id", "row_no", "rated_at", "title", "year_text", "score"]
LIST_COLUMNS = ["export_id", "user_id", "row_no", "list_title", "listed_at", "title",
                "year_text", "is_watchlist"]


def check_vote_rows(vote_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Rating rows with their typed fields, ``outcome`` and quarantine ``reason``."""
    rows = vote_rows.join(_known_files(export_files, "votes"), "export_id", "left")
    ts = site_time("date_text")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_file"))
              .when(ts.isNull(), F.lit("bad_date")))
    score = digits_to_int("score")
    return rows.select(
        "export_id", "user_id", "row_no", ts.alias("rated_at"), "title", "year_text",
        F.when(score.between(1, 10), score).alias("score"),
        "date_text", F.col("score").alias("score_text"), reason.alias("reason"),
        F.when(reason.isNull(), F.lit(TYPED)).otherwise(F.lit(QUARANTINED)).alias("outcome"))


def check_list_rows(list_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """List rows (replays removed) with typed fields, ``outcome`` and ``reason``."""
    rows = distinct_rows(list_rows).join(_known_files(export_files, "lists"), "export_id", "left")
    ts = site_time("date_text")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_file"))
              .when(F.col("date_text").isNull() | (F.col("date_text") == ""), F.lit("empty_date"))
              .when(ts.isNull(), F.lit("bad_date")))
    return rows.select(
        "export_id", "user_id", "row_no", "list_title", ts.alias("listed_at"), "title",
        "year_text", (F.col("list_title") == F.lit(WATCHLIST_TITLE)).alias("is_watchlist"),
        "date_text", reason.alias("reason"),
        F.when(reason.isNull(), F.lit(TYPED)).otherwise(F.lit(QUARANTINED)).alias("outcome"))


def load_legacy(legacy_rows: DataFrame) -> DataFrame:
    """Typed old-site rows; a day that is not a valid d.M.yyyy date fails the job."""
    day = dotted_date("date_added_kp")
    added_on = F.when(F.col("date_added_kp").isNotNull() & day.isNull(),
                      F.raise_error(F.concat(F.lit("unparseable date_added_kp: "),
                                             F.col("date_added_kp")))).otherwise(day)
    return legacy_rows.select(
        "export_id", "user_id", "row_no", "movie", added_on.cast("date").alias("added_on"),
        "year_text", F.nullif(F.col("orig_name"), F.lit("")).alias("orig_name"),
        digits_to_int("number").alias("rank"))


def _per_file(rows: DataFrame, kind: str, blank, watch, bad) -> DataFrame:
    per_row = rows.groupBy("export_id", "row_no").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(blank.cast("int")).alias("_blank"),
        F.max(watch.cast("int")).alias("_watch"),
        F.max(bad.cast("int")).alias("_bad"))
    return per_row.groupBy("export_id").agg(
        F.lit(kind).alias("kind"),
        F.count(F.lit(1)).alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("replayed_rows"),
        F.sum("_blank").cast("long").alias("blank_rows"),
        F.sum("_watch").cast("long").alias("watchlist_rows"),
        F.sum("_bad").cast("long").alias("bad_dates"))


def export_file_report(export_files, vote_rows, list_rows, legacy_rows) -> DataFrame:
    """Per export file: distinct rows, replayed rows, blanks, watchlist rows, bad dates."""
    no = F.lit(False)
    votes = _per_file(vote_rows, "votes", F.col("title").isNull(), no,
                      site_time("date_text").isNull())
    lists = _per_file(list_rows, "lists", F.col("title").isNull(),
                      F.coalesce(F.col("list_title") == F.lit(WATCHLIST_TITLE), no),
                      site_time("date_text").isNull())
    legacy = _per_file(legacy_rows, "legacy", F.col("movie").isNull(), no,
                       dotted_date("date_added_kp").isNull())
    counts = votes.unionByName(lists).unionByName(legacy)
    files = export_files.select("export_id", "user_id", "kind")
    out = files.join(counts, ["export_id", "kind"], "left")
    measures = ["rows", "replayed_rows", "blank_rows", "watchlist_rows", "bad_dates"]
    return out.select("export_id", "user_id", "kind",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in measures])


_LATE_SCHEMA = StructType([StructField("export_id", LongType()),
                           StructField("newer_files", LongType())])


def _count_newer_received_earlier(files: pd.DataFrame) -> pd.DataFrame:
    """For each file, files later in export order but received earlier (Fenwick tree)."""
    files = files.sort_values(["exported_at", "export_id"], kind="mergesort")
    received = files["received_at"].to_numpy()
    ranks = np.searchsorted(np.sort(received), received, side="left")
    tree = np.zeros(len(files) + 1, dtype=np.int64)
    newer = np.zeros(len(files), dtype=np.int64)
    for i in range(len(files) - 1, -1, -1):
        r, total = ranks[i], 0
        while r > 0:
            total += tree[r]
            r -= r & -r
        newer[i] = total
        r = ranks[i] + 1
        while r <= len(files):
            tree[r] += 1
            r += r & -r
    return pd.DataFrame({"export_id": files["export_id"].to_numpy(), "newer_files": newer})


def late_export_files(export_files: DataFrame) -> DataFrame:
    """Files that landed after a newer file (by export time) of the same user and kind.

    Counting, per file, the later-exported files received earlier is an
    inversion count; it runs per (user, kind) over file metadata only, in
    O(n log n), without pairing files.
    """
    meta = export_files.select("export_id", "user_id", "kind", "exported_at", "received_at")
    counts = meta.groupBy("user_id", "kind").applyInPandas(
        _count_newer_received_earlier, _LATE_SCHEMA)
    late = counts.where(F.col("newer_files") > 0)
    delay = F.floor(F.timestamp_diff("MICROSECOND", F.col("exported_at"), F.col("received_at"))
                    / F.lit(86_400_000_000)).cast("long")
    return late.join(meta, "export_id").select(
        "export_id", "user_id", "kind", "newer_files", delay.alias("delay_days"))


def replayed_export_rows(list_rows: DataFrame) -> DataFrame:
    """List files loaded more than once: copies per line, distinct lines and extra rows."""
    per_row = list_rows.groupBy("export_id", "row_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min("user_id").alias("user_id"))
    per_file = per_row.groupBy("export_id").agg(
        F.min("user_id").alias("user_id"),
        F.max("_n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("extra_rows"))
    return per_file.where(F.col("copies") > 1)


def unparseable_dates(vote_rows, list_rows, legacy_rows) -> DataFrame:
    """Every export row whose date text is not a valid time in its file's format."""
    def bad(df, source, date_col, ok, list_title):
        rows = df.where(ok.isNull())
        return distinct_rows(rows).select(
            F.lit(source).alias("source"), "export_id", "row_no", "user_id",
            F.col(date_col).alias("date_text"), list_title.alias("list_title"))
    none = F.lit(None).cast("string")
    return (bad(vote_rows, "vote_rows", "date_text", site_time("date_text"), none)
            .unionByName(bad(list_rows, "list_rows", "date_text", site_time("date_text"),
                             F.col("list_title")))
            .unionByName(bad(legacy_rows, "legacy_rows", "date_added_kp",
                             dotted_date("date_added_kp"), none)))


def list_name_census(list_rows: DataFrame) -> DataFrame:
    """Every distinct list name with its rows and users, to spot lookalike names."""
    rows = distinct_rows(list_rows)
    return rows.groupBy("list_title").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"),
        (F.col("list_title") == F.lit(WATCHLIST_TITLE)).alias("is_watchlist"))


def doubled_watchlist_exports(list_rows: DataFrame) -> DataFrame:
    """Per list file, watchlist rows that repeat an earlier film of the same file."""
    watch = distinct_rows(list_rows.where(F.col("list_title") == F.lit(WATCHLIST_TITLE)))
    per_film = watch.groupBy("export_id", "title", "year_text").agg(
        F.count(F.lit(1)).alias("_n"), F.min("user_id").alias("user_id"))
    out = per_film.groupBy("export_id").agg(
        F.min("user_id").alias("user_id"),
        F.sum("_n").alias("watch_rows"),
        F.count(F.lit(1)).alias("distinct_films"))
    return out.withColumn("repeated_rows", F.col("watch_rows") - F.col("distinct_films"))


def _year_texts(vote_rows, list_rows, legacy_rows) -> DataFrame:
    return (vote_rows.select("year_text").unionAll(list_rows.select("year_text"))
            .unionAll(legacy_rows.select("year_text")).where(F.col("year_text").isNotNull()))


def coerce_year_text(vote_rows, list_rows, legacy_rows) -> DataFrame:
    """Each distinct year text, its integer when it is a plain year, and its row count."""
    texts = _year_texts(vote_rows, list_rows, legacy_rows)
    counts = texts.groupBy("year_text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("year_text", digits_to_int("year_text").alias("release_year"), "rows")


def year_range_midpoints(vote_rows, list_rows, legacy_rows) -> DataFrame:
    """Each distinct year text with a plain year, or a range's truncated middle year."""
    texts = _year_texts(vote_rows, list_rows, legacy_rows).distinct()
    return texts.select("year_text", year_range_midpoint("year_text").alias("midpoint"))


# Jobs over the raw tables --------------------------------------------------

def run_load_vote_exports(spark, tables_dir, out_path: str | None = None):
    t = Tables(spark, tables_dir)
    path = out_path or work_path(spark, "vote_exports")
    rows = _write_outcomes(check_vote_rows(t.vote_rows(), t.export_files()), path)
    return rows.where(F.col("outcome") == TYPED).select(*VOTE_COLUMNS)


def run_load_list_exports(spark, tables_dir, out_path: str | None = None):
    t = Tables(spark, tables_dir)
    path = out_path or work_path(spark, "list_exports")
    rows = _write_outcomes(check_list_rows(t.list_rows(), t.export_files()), path)
    return rows.where(F.col("outcome") == TYPED).select(*LIST_COLUMNS)


def run_load_legacy_rows(spark, tables_dir):
    return load_legacy(Tables(spark, tables_dir).legacy_rows())


def run_export_file_report(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return export_file_report(t.export_files(), t.vote_rows(), t.list_rows(), t.legacy_rows())


def run_late_export_files(spark, tables_dir):
    return late_export_files(Tables(spark, tables_dir).export_files())


def run_replayed_export_rows(spark, tables_dir):
    return replayed_export_rows(Tables(spark, tables_dir).list_rows())


def _vll(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return t.vote_rows(), t.list_rows(), t.legacy_rows()


def run_unparseable_dates(spark, tables_dir):
    return unparseable_dates(*_vll(spark, tables_dir))


def run_list_name_census(spark, tables_dir):
    return list_name_census(Tables(spark, tables_dir).list_rows())


def run_doubled_watchlist_exports(spark, tables_dir):
    return doubled_watchlist_exports(Tables(spark, tables_dir).list_rows())


def run_coerce_year_text(spark, tables_dir):
    return coerce_year_text(*_vll(spark, tables_dir))


def run_year_range_midpoint(spark, tables_dir):
    return year_range_midpoints(*_vll(spark, tables_dir))

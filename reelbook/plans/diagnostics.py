"""Views into each reconciliation step, to see why a film landed where it did.

Each job exposes one intermediate result of the ledger build (the
watchlist filter, first-in-file-order deduplication, keys, occurrence
numbers, the outer match) or a count of the rows some step drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions import (
    digits_to_int,
    dotted_date_year,
    is_ascii_digits,
    match_key,
    normalize_title_key,
)
from reelbook.operators import watchlist as wl
from reelbook.plans.ledger import (
    current_watchlist,
    match_watchlists,
    normalize_ratings,
    reconcile_pairs,
)
from reelbook.session import work_path
from reelbook.sources.tables import Tables


def legacy_occurrences(legacy_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Legacy rows with their plain key and its occurrence number in file order."""
    ordered = wl.with_file_time(legacy_rows, export_files)
    return wl.with_occurrence(ordered, match_key("year_text", "movie"), wl.file_order_columns())


def occurrence_number(legacy_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    occ = legacy_occurrences(legacy_rows, export_files)
    return occ.where(F.col("match_key").isNotNull()).select(
        "export_id", "row_no", "user_id", "match_key", "occurrence")


def repeated_legacy_keys(legacy_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Per user, rows whose key already appeared earlier, and how many keys repeat."""
    occ = occurrence_number(legacy_rows, export_files).where(F.col("occurrence") > 0)
    return occ.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("repeated_rows"),
        F.count_distinct("match_key").alias("repeated_keys"))


def disambiguate_legacy_keys(legacy_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    keyed = wl.disambiguate(legacy_occurrences(legacy_rows, export_files))
    return keyed.select("export_id", "row_no", "user_id", "match_key")


def dropped_legacy_collisions(legacy_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Later films sharing a title and year with no original title: their key is null."""
    occ = legacy_occurrences(legacy_rows, export_files)
    lost = (F.col("occurrence") > 0) & F.coalesce(F.col("orig_name") == "", F.lit(True))
    return occ.where(lost).select("export_id", "row_no", "user_id", "movie", "year_text",
                                  "occurrence")


def dedup_watchlist(list_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    kept = current_watchlist(list_rows, export_files)
    return kept.select("user_id", "export_id", "row_no", "title", "year_text", "added_year")


def blank_watchlist_rows(list_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    kept = dedup_watchlist(list_rows, export_files)
    return kept.where(F.col("title").isNull() | F.col("year_text").isNull())


def composite_match_keys(list_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    kept = dedup_watchlist(list_rows, export_files)
    return kept.select("user_id", "export_id", "row_no",
                       match_key("year_text", "title").alias("match_key"))


def outer_match_watchlists(list_rows, legacy_rows, export_files) -> DataFrame:
    m = match_watchlists(list_rows, legacy_rows, export_files)
    return m.select("user_id", "match_key", "side", "legacy_export_id", "legacy_row_no",
                    "current_export_id", "current_row_no")


def restored_added_dates(list_rows, legacy_rows, export_files) -> DataFrame:
    """Matched films: the old site's add year, the current one, and the shift between them."""
    m = match_watchlists(list_rows, legacy_rows, export_files).where(F.col("side") == wl.SIDE_BOTH)
    legacy_year = dotted_date_year("date_added_kp").cast("int")
    return m.select("user_id", "match_key", legacy_year.alias("legacy_year"),
                    F.col("current_added_year").alias("current_year"),
                    (F.col("current_added_year") - legacy_year).cast("int").alias("shift"))


def _side_counts(df: DataFrame, names: dict) -> DataFrame:
    aggs = [F.count(F.when(F.col("side") == side, 1)).alias(name) for side, name in names.items()]
    return df.groupBy("user_id").agg(*aggs)


def legacy_date_sources(list_rows, legacy_rows, export_files) -> DataFrame:
    """Per user, unseen ledger rows by where their add year came from."""
    pairs = reconcile_pairs(list_rows, legacy_rows, export_files)
    return _side_counts(pairs, {wl.SIDE_BOTH: "from_both", wl.SIDE_LEGACY: "legacy_only",
                                wl.SIDE_CURRENT: "current_only"})


def match_rate_by_user(list_rows, legacy_rows, export_files) -> DataFrame:
    """Per user, matched and unmatched watchlist rows and the share of current rows matched."""
    m = match_watchlists(list_rows, legacy_rows, export_files)
    counts = _side_counts(m, {wl.SIDE_CURRENT: "current_only", wl.SIDE_LEGACY: "legacy_only",
                              wl.SIDE_BOTH: "both"})
    denom = F.col("both") + F.col("current_only")
    share = F.when(denom > 0, F.col("both").cast("double") / denom)
    return counts.select("user_id", "current_only", "legacy_only", "both",
                         share.alias("matched_share"))


def near_miss_titles(list_rows, legacy_rows, export_files) -> DataFrame:
    """Unmatched rows of both sites whose keys agree after loose text normalization.

    The unmatched rows are written once, so that the match runs once for both sides.
    """
    path = work_path(list_rows.sparkSession, "unmatched-films")
    (match_watchlists(list_rows, legacy_rows, export_files).where(F.col("side") != wl.SIDE_BOTH)
     .select("user_id", "match_key", "side", "legacy_year_text", "current_year_text").write.parquet(path))
    m = list_rows.sparkSession.read.parquet(path)

    def loose(side, year_col):
        rows = m.where(F.col("side") == side)
        title_part = F.expr(f"substring(match_key, length({year_col}) + 2)")
        return rows.select("user_id", F.col("match_key"),
                           normalize_title_key(F.col(year_col), title_part).alias("_loose"))
    legacy = loose(wl.SIDE_LEGACY, "legacy_year_text").withColumnRenamed("match_key", "legacy_key")
    current = loose(wl.SIDE_CURRENT, "current_year_text").withColumnRenamed("match_key", "current_key")
    return legacy.join(current, ["user_id", "_loose"]).select("user_id", "legacy_key", "current_key")


def legacy_only_films(vote_rows, list_rows, legacy_rows, export_files) -> DataFrame:
    """Old-site films no longer on the current watchlist, and whether the user rated them."""
    m = match_watchlists(list_rows, legacy_rows, export_files).where(F.col("side") == wl.SIDE_LEGACY)
    rated = (normalize_ratings(vote_rows).select("user_id", "title", "release_year").distinct()
             .withColumn("_rated", F.lit(True)))
    films = m.select("user_id", "legacy_export_id", "legacy_row_no", "movie",
                     F.col("legacy_year_text").alias("year_text"),
                     digits_to_int("legacy_year_text").alias("_year"))
    cond = [films.user_id == rated.user_id, films.movie == rated.title,
            films._year == rated.release_year]
    out = films.join(rated, cond, "left")
    return out.select(films.user_id, "legacy_export_id", "legacy_row_no", "movie", "year_text",
                      F.coalesce(F.col("_rated"), F.lit(False)).alias("rated"))


def dropped_series_rows(vote_rows, list_rows, export_files) -> DataFrame:
    """Per user, rating and watchlist rows dropped for a non-numeric (series) year."""
    ratings = vote_rows.select("user_id", "date_text", "title", "year_text").dropDuplicates()
    r = (ratings.where(~is_ascii_digits("year_text"))
         .groupBy("user_id").agg(F.count(F.lit(1)).alias("rating_rows")))
    kept = current_watchlist(list_rows, export_files)
    w = (kept.where(F.col("title").isNotNull() & ~is_ascii_digits("year_text"))
         .groupBy("user_id").agg(F.count(F.lit(1)).alias("watchlist_rows")))
    both = r.join(w, "user_id", "full")
    return both.select("user_id",
                       F.coalesce("rating_rows", F.lit(0)).alias("rating_rows"),
                       F.coalesce("watchlist_rows", F.lit(0)).alias("watchlist_rows"))


# Jobs over the raw tables --------------------------------------------------

def run_filter_watchlist(spark, tables_dir):
    return wl.filter_watchlist(Tables(spark, tables_dir).list_rows())


def run_dedup_watchlist_keep_first(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return dedup_watchlist(t.list_rows(), t.export_files())


def run_blank_watchlist_rows(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return blank_watchlist_rows(t.list_rows(), t.export_files())


def run_composite_match_keys(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return composite_match_keys(t.list_rows(), t.export_files())


def run_occurrence_number(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return occurrence_number(t.legacy_rows(), t.export_files())


def run_repeated_legacy_keys(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return repeated_legacy_keys(t.legacy_rows(), t.export_files())


def run_disambiguate_legacy_keys(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return disambiguate_legacy_keys(t.legacy_rows(), t.export_files())


def run_dropped_legacy_collisions(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return dropped_legacy_collisions(t.legacy_rows(), t.export_files())


def _lle(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return t.list_rows(), t.legacy_rows(), t.export_files()


def run_outer_match_watchlists(spark, tables_dir):
    return outer_match_watchlists(*_lle(spark, tables_dir))


def run_restored_added_dates(spark, tables_dir):
    return restored_added_dates(*_lle(spark, tables_dir))


def run_legacy_date_sources(spark, tables_dir):
    return legacy_date_sources(*_lle(spark, tables_dir))


def run_match_rate_by_user(spark, tables_dir):
    return match_rate_by_user(*_lle(spark, tables_dir))


def run_near_miss_titles(spark, tables_dir):
    return near_miss_titles(*_lle(spark, tables_dir))


def run_legacy_only_films(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return legacy_only_films(t.vote_rows(), t.list_rows(), t.legacy_rows(), t.export_files())


def run_dropped_series_rows(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return dropped_series_rows(t.vote_rows(), t.list_rows(), t.export_files())

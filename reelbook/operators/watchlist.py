"""Steps that reconcile the current site's watchlist with the old site's list.

Row order matters twice: the first of several equal watchlist rows wins,
and the first of several old-site films sharing a title and year keeps the
plain key.  "File order" is always explicit: the file's ``exported_at``,
then ``export_id``, then ``row_no`` (or any other order columns a caller
passes), never the physical order of a scan.

Windows partition by user *and* film key, so one very large user spreads
over many tasks; filters on the watchlist name and on null keys run before
any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbook.functions import (
    WATCHLIST_TITLE,
    digits_to_int,
    match_key,
    strict_dotted_date_year,
    strict_site_time_year,
)

SIDE_BOTH = "both"
SIDE_LEGACY = "legacy"
SIDE_CURRENT = "current"


def file_order_columns(prefix: str = "") -> list[Column]:
    """Sort columns for file order, after :func:`with_file_time`."""
    return [F.col(f"{prefix}file_exported_at").asc_nulls_last(),
            F.col(f"{prefix}export_id").asc(), F.col(f"{prefix}row_no").asc()]


def with_file_time(rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Attach each row's file export time as ``file_exported_at``.

    ``export_files`` has one small row per file; adaptive execution
    broadcasts it when it is small and falls back to a shuffle join when
    it is not.
    """
    files = export_files.select("export_id", F.col("exported_at").alias("file_exported_at"))
    return rows.join(files, "export_id", "left")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row per (export_id, row_no): repeated loads of a file are exact copies."""
    return rows.dropDuplicates(["export_id", "row_no"])


def filter_watchlist(list_rows: DataFrame, list_title: str = WATCHLIST_TITLE) -> DataFrame:
    """Rows of the watchlist, compared exactly, once per (export_id, row_no)."""
    watch = list_rows.where(F.col("list_title") == F.lit(list_title))
    owner = [c for c in watch.columns if c == "user_id"]
    return distinct_rows(watch).select(
        "export_id", *owner, "row_no", "date_text", "title", "year_text")


def dedup_keep_first(watch: DataFrame, export_files: DataFrame,
                     by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Keep the first row in file order among rows equal in title and year text.

    Two nulls are equal.  The kept row's date gives ``added_year``; a
    missing date gives null, a malformed one fails the job.
    """
    ordered = with_file_time(watch, export_files)
    w = Window.partitionBy(*by, "title", "year_text").orderBy(*file_order_columns())
    kept = (ordered.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1))
    return kept.select(
        *by, "export_id", "row_no", "title", "year_text",
        strict_site_time_year("date_text").alias("added_year"))


def with_occurrence(rows: DataFrame, key: Column, order: Sequence[Column],
                    by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Add ``match_key`` and its zero-based ``occurrence`` among equal keys.

    Rows with a null key get occurrence null; they are spread over tasks
    by their own identity instead of piling up in one null-key partition.
    """
    keyed = rows.withColumn("match_key", key)
    spread = F.when(F.col("match_key").isNull(), F.monotonically_increasing_id())
    keyed = keyed.withColumn("_spread", spread)
    w = Window.partitionBy(*by, "match_key", "_spread").orderBy(*order)
    occurrence = F.when(F.col("match_key").isNotNull(), F.row_number().over(w) - 1)
    return keyed.withColumn("occurrence", occurrence.cast("int")).drop("_spread")


def disambiguate(rows: DataFrame) -> DataFrame:
    """First occurrence keeps its key; later ones get ``key-original_title``.

    An empty or missing original title makes the later key null, so that
    film cannot match and leaves the ledger.
    """
    orig = F.nullif(F.col("orig_name"), F.lit(""))
    key = (F.when(F.col("occurrence") == 0, F.col("match_key"))
           .otherwise(F.concat(F.col("match_key"), F.lit("-"), orig)))
    return rows.withColumn("match_key", key)


def legacy_side(legacy_rows: DataFrame, export_files: DataFrame,
                by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Old-site rows with disambiguated keys, in the shape :func:`outer_match` takes."""
    ordered = with_file_time(legacy_rows, export_files)
    return keyed_legacy(ordered, file_order_columns(), "export_id", "row_no", by)


def keyed_legacy(rows: DataFrame, order: Sequence[Column], source_col: str, row_col: str,
                 by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Disambiguated ``match_key`` for old-site rows in the given order.

    ``rows`` holds ``movie``, ``year_text``, ``orig_name`` and
    ``date_added_kp``; ``source_col`` and ``row_col`` identify a row (a
    file and line, or a page and item).
    """
    with_occ = with_occurrence(rows, match_key("year_text", "movie"), order, by)
    return disambiguate(with_occ).select(
        *by, "match_key",
        F.col(source_col).alias("legacy_export_id"),
        F.col(row_col).alias("legacy_row_no"),
        "movie", F.col("year_text").alias("legacy_year_text"),
        F.col("date_added_kp"), "orig_name", "occurrence")


def current_side(watch_kept: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Deduplicated current watchlist rows with their ``year-title`` key."""
    return watch_kept.select(
        *by, match_key("year_text", "title").alias("match_key"),
        F.col("export_id").alias("current_export_id"),
        F.col("row_no").alias("current_row_no"),
        "title", F.col("year_text").alias("current_year_text"),
        F.col("added_year").alias("current_added_year"))


def outer_match(legacy: DataFrame, current: DataFrame,
                by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Full outer equi-join of both sides on user and key; null keys never match.

    The null-key filter is applied to both inputs, since it cannot be
    pushed through a full join.  ``side`` tells which sides are present.
    A date that does not parse fails the job on every row, also on those
    that have no key or are dropped later.
    """
    lhs = legacy.where(has_key(legacy_added_year()))
    rhs = current.where(has_key(F.col("current_added_year")))
    joined = lhs.join(rhs, [*by, "match_key"], "full")
    side = (F.when(F.col("legacy_row_no").isNotNull() & F.col("current_row_no").isNotNull(),
                   F.lit(SIDE_BOTH))
            .when(F.col("legacy_row_no").isNotNull(), F.lit(SIDE_LEGACY))
            .otherwise(F.lit(SIDE_CURRENT)))
    return joined.withColumn("side", side)


def has_key(strict_year: Column) -> Column:
    """Whether a row has a key.  It is one condition with the date's check, so that no row is dropped before its date is read."""
    return F.when(strict_year < 0, F.lit(False)).otherwise(F.col("match_key").isNotNull())


def legacy_added_year(date_col: str = "date_added_kp") -> Column:
    return strict_dotted_date_year(date_col)


def pair_fields(legacy_year: Column | None = None) -> dict[str, Column]:
    """Ledger fields of a matched pair, by name.

    The add year prefers the old site even when it is later; title and
    release year prefer the current site.
    """
    if legacy_year is None:
        legacy_year = legacy_added_year()
    legacy_year = F.when(F.col("legacy_row_no").isNotNull(), legacy_year)
    return {
        "added_year": F.coalesce(legacy_year, F.col("current_added_year")).cast("int"),
        "title": F.coalesce(F.col("title"), F.col("movie")),
        "release_year": digits_to_int(F.coalesce(F.col("current_year_text"), F.col("legacy_year_text"))),
    }


def merge_pairs(matched: DataFrame, legacy_year: Column | None = None,
                by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per matched pair, the unseen ledger fields with the right priorities.

    Pairs without a numeric release year (series ranges) or without any add
    year are dropped.
    """
    fields = [c.alias(name) for name, c in pair_fields(legacy_year).items()]
    out = matched.select(*by, *fields, F.col("side"))
    return out.where(F.col("release_year").isNotNull() & F.col("added_year").isNotNull())

"""The ledger: one row per seen (rated) or unseen (listed) film per user.

``normalize_ratings`` turns rating exports into seen rows,
``reconcile_watchlists`` merges the current watchlist with the old site's
list into unseen rows with the original add years restored, and
``build_ledger`` stacks both.  A film both rated and still listed is
counted as seen and as unseen; a film rated twice counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions import digits_to_int, strict_site_time_year
from reelbook.operators import watchlist as wl
from reelbook.session import work_path
from reelbook.sources.site_exports import (
    LEGACY_HEADER,
    LISTS_HEADER,
    VOTES_HEADER,
    read_site_exports,
)
from reelbook.sources.tables import Tables

LEDGER_COLUMNS = ["user_id", "added_year", "title", "release_year", "seen"]


def normalize_ratings(vote_rows: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Seen rows from ratings.

    The same rating seen in two overlapping files counts once; a film
    rated again at another time stays a separate row.  Series ranges and
    other non-numeric years are dropped; blank rows (year 0) are kept.
    """
    distinct = vote_rows.select(*by, "date_text", "title", "year_text").dropDuplicates()
    # One condition, so that a bad date fails the job on every row and whatever columns are used later.
    numeric_year = digits_to_int("year_text").isNotNull()
    kept = distinct.where(F.when(strict_site_time_year("date_text") < 0, F.lit(False)).otherwise(numeric_year))
    return kept.select(
        *by,
        strict_site_time_year("date_text").alias("added_year"),
        "title",
        digits_to_int("year_text").alias("release_year"),
        F.lit(1).alias("seen"))


def current_watchlist(list_rows: DataFrame, export_files: DataFrame,
                      by: Sequence[str] = ("user_id",)) -> DataFrame:
    """The current site's watchlist after removing repeated films (first in file order wins)."""
    return wl.dedup_keep_first(wl.filter_watchlist(list_rows), export_files, by)


def match_watchlists(list_rows: DataFrame, legacy_rows: DataFrame, export_files: DataFrame,
                     by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Full outer match of the current watchlist and the old site's list."""
    current = wl.current_side(current_watchlist(list_rows, export_files, by), by)
    legacy = wl.legacy_side(legacy_rows, export_files, by)
    return wl.outer_match(legacy, current, by)


def reconcile_pairs(list_rows: DataFrame, legacy_rows: DataFrame, export_files: DataFrame,
                    by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Unseen ledger rows with the match ``side`` they came from."""
    return wl.merge_pairs(match_watchlists(list_rows, legacy_rows, export_files, by), by=by)


def reconcile_watchlists(list_rows: DataFrame, legacy_rows: DataFrame, export_files: DataFrame,
                         by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Unseen ledger rows: both watchlists merged, original add years restored."""
    pairs = reconcile_pairs(list_rows, legacy_rows, export_files, by)
    return pairs.select(*by, "added_year", "title", "release_year",
                        F.lit(0).alias("seen"))


def ledger_from_tables(tables: Tables) -> DataFrame:
    """The ledger of every user, computed from the raw tables."""
    seen = normalize_ratings(tables.vote_rows())
    unseen = reconcile_watchlists(tables.list_rows(), tables.legacy_rows(),
                                  tables.export_files())
    return stack_ledger(seen, unseen)


def stack_ledger(seen: DataFrame, unseen: DataFrame) -> DataFrame:
    """Seen rows followed by unseen rows, by column name, repeats kept."""
    return seen.select(*LEDGER_COLUMNS).unionByName(unseen.select(*LEDGER_COLUMNS))


# Ledger tables are partitioned by a hash bucket of the user, so a rebuild
# can replace the buckets of some users (dynamic partition overwrite)
# without one folder per user; rows are sorted by user inside each file.
USER_BUCKET = "user_bucket"


def user_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("user_id")), F.lit(buckets)).cast("int")


def write_user_table(df: DataFrame, path: str, buckets: int = 16) -> None:
    """Write rows partitioned by user bucket and clustered by user, replacing the whole table.

    Tasks follow the size of the data: a bucket that outgrows the advisory
    partition size, such as that of a user with a tenth of all rows, is
    written by several tasks into several files.
    """
    bucketed = df.withColumn(USER_BUCKET, user_bucket(buckets))
    out = bucketed.hint("rebalance", USER_BUCKET).sortWithinPartitions(USER_BUCKET, "user_id")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(USER_BUCKET).parquet(path))


def keep_user_table(df: DataFrame, path: str, buckets: int = 16) -> DataFrame:
    """Write rows as :func:`write_user_table` does and return the table; without rows it is empty."""
    write_user_table(df, path, buckets)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def build_ledger(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                 buckets: int = 16) -> DataFrame:
    """Build every user's ledger, write it as a user-bucketed table and return it."""
    ledger = ledger_from_tables(Tables(spark, tables_dir))
    return keep_user_table(ledger, out_path or work_path(spark, "ledger"), buckets)


def ledger_from_export_files(spark: SparkSession, folder: str, export_files: DataFrame,
                             out_path: str | None = None, buckets: int = 16) -> DataFrame:
    """The ledger built straight from delivered files, written as a table and returned.

    ``folder`` holds ``votes``, ``lists`` and ``legacy``, each with files named
    ``<export_id>.tsv``.  ``export_files`` gives only each file's owner, kind
    and export time.  Every field is read as text and an empty one is null.
    """
    def rows(kind: str, header: dict[str, str], encoding: str) -> DataFrame:
        read = read_site_exports(spark, f"{folder}/{kind}", header, encoding)
        texts = {c: F.nullif(F.col(c), F.lit("")) for c in header.values()}
        owners = export_files.where(F.col("kind") == kind).select("export_id", "user_id")
        return read.withColumns(texts).join(owners, "export_id")

    seen = normalize_ratings(rows("votes", VOTES_HEADER, "UTF-16"))
    unseen = reconcile_watchlists(rows("lists", LISTS_HEADER, "UTF-16"),
                                  rows("legacy", LEGACY_HEADER, "UTF-8"), export_files)
    return keep_user_table(stack_ledger(seen, unseen), out_path or work_path(spark, "ledger-from-files"), buckets)


def single_account_ledger(vote_rows: DataFrame, list_rows: DataFrame, legacy_rows: DataFrame,
                          export_files: DataFrame) -> DataFrame:
    """The ledger of one account whose exports carry no ``user_id``; all files belong together."""
    seen = normalize_ratings(vote_rows, by=())
    unseen = reconcile_watchlists(list_rows, legacy_rows, export_files, by=())
    return seen.unionByName(unseen)


def run_single_account_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All export files taken as one account's, whatever owner the tables name."""
    t = Tables(spark, tables_dir)
    return single_account_ledger(*[rows.drop("user_id") for rows in (
        t.vote_rows(), t.list_rows(), t.legacy_rows(), t.export_files())])


def run_normalize_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_ratings(Tables(spark, tables_dir).vote_rows())


def run_reconcile_watchlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reconcile_watchlists(t.list_rows(), t.legacy_rows(), t.export_files())

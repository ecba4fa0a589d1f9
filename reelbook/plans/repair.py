"""Check a kept ledger against a full rebuild and put differing users' rows right.

Ledgers are compared as bags of rows: order doesn't matter and repeats count.  Each user's
rows are first reduced to their number and two sums of hashes, so that only the rows of users
who differ are compared one by one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.plans.ledger import LEDGER_COLUMNS, keep_user_table, user_bucket
from reelbook.session import work_path
from reelbook.streaming.storage import read_user_rows, replace_users

log = logging.getLogger(__name__)


def user_checksums(ledger: DataFrame) -> DataFrame:
    """``user_id, rows, low, high``: rows per user and the sums of both halves of the rows' hashes."""
    half = F.xxhash64(*LEDGER_COLUMNS)
    return ledger.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(half.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(F.shiftrightunsigned(half, 32)).alias("high"))


def ledger_differences(kept: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per differing user: rows of both ledgers, rows that the kept one lacks and rows that only it has.

    Two users' rows with equal number and hash sums are taken as equal, which is wrong once in 2^64 cases.
    """
    sides = [user_checksums(side).select("user_id", F.struct("rows", "low", "high").alias(name))
             for side, name in ((kept, "a"), (rebuilt, "b"))]
    users = sides[0].join(sides[1], "user_id", "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("user_id")
    tagged = [side.select(*LEDGER_COLUMNS, F.lit(n).alias("kept"), F.lit(1 - n).alias("rebuilt")).join(users, "user_id", "left_semi")
              for side, n in ((kept, 1), (rebuilt, 0))]
    rows = tagged[0].unionByName(tagged[1]).groupBy(*LEDGER_COLUMNS).agg(F.sum("kept").alias("kept"), F.sum("rebuilt").alias("rebuilt"))
    zero = F.lit(0).cast("long")
    return rows.groupBy("user_id").agg(
        F.sum("kept").alias("kept_rows"), F.sum("rebuilt").alias("true_rows"),
        F.sum(F.greatest(F.col("rebuilt") - F.col("kept"), zero)).alias("missing_rows"),
        F.sum(F.greatest(F.col("kept") - F.col("rebuilt"), zero)).alias("extra_rows"))


def repair_ledger(kept_path: str, rebuilt: DataFrame, buckets: int = 16) -> DataFrame:
    """Replace the differing users' rows in the ledger table at ``kept_path`` and return what differed.

    The table has ``buckets`` user buckets, of which only those with differing
    users are rewritten.  Afterwards both ledgers are compared again; a difference that is left fails the job.
    """
    spark = rebuilt.sparkSession
    rebuilt = keep_user_table(rebuilt, work_path(spark, "rebuilt-ledger"), buckets)

    def differences() -> DataFrame:
        return ledger_differences(read_user_rows(spark, kept_path, rebuilt.schema), rebuilt)

    path = work_path(spark, "ledger-differences")
    found = differences()
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    touched = [r[0] for r in found.select(user_bucket(buckets)).distinct().collect()]
    if touched:
        rows = rebuilt.join(found.select("user_id"), "user_id", "left_semi").select(*rebuilt.columns)
        replace_users(spark, kept_path, work_path(spark, "repaired-buckets"), rows, found.select("user_id"), buckets, touched)
        left = differences().count()
        if left:
            raise RuntimeError(f"{left} users still differ after the repair of {kept_path}")
    log.info("repaired buckets: %s of %s", len(touched), buckets)
    return found

"""Saved HTML pages read straight from a folder, one row per file.

Users save their old-site watchlist pages from a browser into a folder.
:func:`read_saved_pages` turns every ``.html`` file under that folder
(at any depth) into one page row with the columns of the ``watch_pages``
table, so the extraction jobs run on files and on the table alike.

Each file is read whole as UTF-8 text.  Spark packs many small files into
one task, so a folder of millions of pages still reads in parallel
without one task per file.
"""

from __future__ import annotations

from urllib.parse import quote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Where the owner's id sits in a saved page's path, e.g. ``.../user=17/page-3.html``.
USER_IN_PATH = r"user[=_-]?([0-9]+)"


def read_saved_pages(spark: SparkSession, folder: str, user_id: int | None = None,
                     user_pattern: str = USER_IN_PATH) -> DataFrame:
    """Page rows (``page_id, user_id, file_path, saved_at, html``) of every ``.html`` file.

    ``user_id`` names the owner of every page; without it the owner is the
    first group of ``user_pattern`` found in the part of the file path below
    ``folder`` (null when that has none).  ``page_id`` is a 64-bit hash of the file path, stable
    across runs; two paths share an id with odds of about one in 3,700
    at a hundred million pages, and ``file_path`` stays the exact key.
    ``saved_at`` is the file's modification time.  An
    empty file gives no row; it holds no items either.
    """
    raw = (spark.read.option("recursiveFileLookup", "true")
           .option("pathGlobFilter", "*.html")
           .text(folder, wholetext=True))
    path = F.col("_metadata.file_path")
    if user_id is not None:
        owner = F.lit(user_id).cast("bigint")
    else:
        base = quote(urlsplit(folder).path.rstrip("/"))
        below = F.substring(path, F.locate(base, path) + len(base), F.length(path)) if base else path
        owner = F.nullif(F.regexp_extract(below, user_pattern, 1), F.lit("")).try_cast("bigint")
    return raw.select(
        F.xxhash64(path).alias("page_id"),
        owner.alias("user_id"),
        path.alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("saved_at"),
        F.col("value").alias("html"))

"""Small hand-built inputs with known results (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

FILES_SCHEMA = ("export_id bigint, user_id bigint, kind string, file_name string, encoding string, "
                "exported_at timestamp_ntz, received_at timestamp_ntz")
VOTES_SCHEMA = ("export_id bigint, user_id bigint, row_no bigint, date_text string, title string, "
                "year_text string, score string")
LISTS_SCHEMA = ("export_id bigint, user_id bigint, row_no bigint, list_title string, "
                "date_text string, title string, year_text string")
LEGACY_SCHEMA = ("export_id bigint, user_id bigint, row_no bigint, movie string, "
                 "date_added_kp string, year_text string, orig_name string, number string")

W = "Буду смотреть"
T0 = dt.datetime(2021, 8, 1)


def golden(spark: SparkSession, user: int = 7, id_base: int = 0):
    """The worked example: ratings, current lists and the old site's list of one user."""
    files = spark.createDataFrame([
        (id_base + 1, user, "votes", "v.csv", "UTF-16LE", T0, T0),
        (id_base + 2, user, "lists", "l.csv", "UTF-16LE", T0, T0),
        (id_base + 3, user, "legacy", "k.tsv", "UTF-8", T0, T0),
    ], FILES_SCHEMA)
    votes = spark.createDataFrame([
        (id_base + 1, user, 0, "2019-03-01 10:00:00", "Альфа", "1999", "7"),
        (id_base + 1, user, 1, "2021-05-02 11:00:00", "Бета", "2005", "8"),
        (id_base + 1, user, 2, "2021-06-03 12:00:00", "Сериал", "2010-2015", None),
        (id_base + 1, user, 3, "2021-07-04 13:00:00", "Альфа", "1999", "9"),
    ], VOTES_SCHEMA)
    lists = spark.createDataFrame([
        (id_base + 2, user, 0, W, "2021-01-10 09:00:00", "Гамма", "2005"),
        (id_base + 2, user, 1, W, "2021-01-11 09:00:00", "Дельта", "2017"),
        (id_base + 2, user, 2, W, "2019-01-12 09:00:00", "Дельта", "2017"),
        (id_base + 2, user, 3, "Избранное", "not a date", "Омега", "2001"),
        (id_base + 2, user, 4, W, "2021-01-13 09:00:00", "Сага", "2010-2015"),
        (id_base + 2, user, 5, W, "2021-01-14 09:00:00", None, "0"),
        (id_base + 2, user, 6, W, "2018-01-15 09:00:00", "Двойник", "2006"),
    ], LISTS_SCHEMA)
    legacy = spark.createDataFrame([
        (id_base + 3, user, 0, "Гамма", "05.02.2018", "2005", "Gamma", "1"),
        (id_base + 3, user, 1, "Бета", "06.02.2018", "2005", "Beta", "2"),
        (id_base + 3, user, 2, "Двойник", "07.02.2019", "2006", "Twin A", "3"),
        (id_base + 3, user, 3, "Двойник", "08.02.2018", "2006", "Twin B", "4"),
        (id_base + 3, user, 4, "Двойник", "09.02.2019", "2006", None, "5"),
        (id_base + 3, user, 5, "Сага", "10.02.2019", "2010", "Saga", "6"),
    ], LEGACY_SCHEMA)
    return files, votes, lists, legacy


GOLDEN_LEDGER = [
    (2019, "Альфа", 1999, 1), (2021, "Альфа", 1999, 1), (2018, "Бета", 2005, 0),
    (2021, "Бета", 2005, 1), (2018, "Гамма", 2005, 0), (2018, "Двойник", 2006, 0),
    (2019, "Двойник", 2006, 0), (2021, "Дельта", 2017, 0), (2019, "Сага", 2010, 0),
]

GOLDEN_BACKLOG = [(2018, 3, 0, 3), (2019, 3, 1, 2), (2021, 3, 2, 1)]

GOLDEN_SNAPSHOTS = [
    (2018, 2005, 2, 0, 2), (2018, 2006, 1, 0, 1),
    (2019, 1999, 1, 1, 0), (2019, 2005, 2, 0, 2), (2019, 2006, 2, 0, 2), (2019, 2010, 1, 0, 1),
    (2020, 1999, 1, 1, 0), (2020, 2005, 2, 0, 2), (2020, 2006, 2, 0, 2), (2020, 2010, 1, 0, 1),
    (2021, 1999, 2, 2, 0), (2021, 2005, 3, 1, 2), (2021, 2006, 2, 0, 2), (2021, 2010, 1, 0, 1),
    (2021, 2017, 1, 0, 1),
]


def write_tables(folder: str, files, votes, lists, legacy, pages=None) -> str:
    """Write DataFrames as the Parquet tables the jobs read from ``folder``."""
    for name, df in [("export_files", files), ("vote_rows", votes), ("list_rows", lists),
                     ("legacy_rows", legacy)] + ([("watch_pages", pages)] if pages is not None else []):
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder

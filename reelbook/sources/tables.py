"""Access to the raw input tables, stored as Parquet under one folder.

Each reader selects only the columns a job needs, so the scan prunes
columns and Catalyst pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

EXPORT_FILES = "export_files"
VOTE_ROWS = "vote_rows"
LIST_ROWS = "list_rows"
LEGACY_ROWS = "legacy_rows"
WATCH_PAGES = "watch_pages"
LIST_SNAPSHOTS = "list_snapshots"
SNAPSHOT_FILMS = "snapshot_films"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


class Tables:
    """The raw inputs of one deployment, read lazily from ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def export_files(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, EXPORT_FILES)

    def vote_rows(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, VOTE_ROWS)

    def list_rows(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, LIST_ROWS)

    def legacy_rows(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, LEGACY_ROWS)

    def list_snapshots(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, LIST_SNAPSHOTS)

    def snapshot_films(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, SNAPSHOT_FILMS)

    def watch_pages(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, WATCH_PAGES)

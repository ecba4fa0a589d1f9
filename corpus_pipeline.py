"""From raw documents to a sharded training corpus, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on,
with the columns of the input; the last adds where each row is stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.llm import decontaminate, jaccard_join, mixing, quality, sharding
from reelbook.llm.frames import keep
from reelbook.llm.jobs import SHARDS


def good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    benchmark = spark.read.parquet(os.path.join(tables_dir, "benchmark.parquet"))
    return decontaminate.keep_clean(docs, benchmark)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: every document at least once, those of small sources more often."""
    rows = docs.select("doc_id", "source", mixing.count_tokens(F.col("text")).alias("n_tokens"),
                       F.struct(*docs.columns).alias("_row"))
    return mixing.mix_sources(rows).select("_row.*")


def placed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every row with its slot and shard."""
    return sharding.place(docs, sharding.shard_names(SHARDS))


STAGES = [
    ("quality rules", good_texts),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("source mixture", mixed),
    ("shard placement", placed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each is written before the next one reads it."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

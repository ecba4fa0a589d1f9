"""The operators of this package applied to whole tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.llm import (
    decontaminate,
    jaccard_join,
    licenses,
    mixing,
    quality,
    resampling,
    sharding,
    substrings,
    token_counts,
    toxicity,
    warc,
)
from reelbook.session import work_path

SHARDS = 256


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def run_page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list the records."""
    manifest = warc.write_pages(_table(spark, tables_dir, "pages"), work_path(spark, "archive"))
    return warc.read_pages(manifest)


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many lie in passages that occur earlier, and a digest of the rest."""
    return substrings.remove_repeats(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def run_source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of all documents: one row each time a document is read, with its turn."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", mixing.count_tokens(F.col("text")).alias("n_tokens"))
    return mixing.mix_sources(docs)


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept."""
    out = quality.quality_report(_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      "base_failed", "kept", "lang", "source", "n_lines")


def run_shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slot and shard of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "n_chars")
    return sharding.place(docs, sharding.shard_names(SHARDS))


def run_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, the document encoded as a whole."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), token_counts.read_ranks())


def run_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words inside benchmark passages and a digest of the items found."""
    marked = decontaminate.mark_passages(
        _table(spark, tables_dir, "documents").select("doc_id", "text"),
        _table(spark, tables_dir, "benchmark"), drop=("text",))
    return marked.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return jaccard_join.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def run_license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document.  A third of the labels, chosen by a checksum of the id, is held out for testing."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.learn_examples(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def run_target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark; all others without a rank."""
    drawn = resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))

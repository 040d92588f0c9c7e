"""Clean a table of documents for training: a chain of stages, each stored before the next one reads it.

Stages take (spark, docs, base), where `base` is the folder with the other tables, and return a
DataFrame. All but the last return the columns of the documents; the last adds shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import decontamination, mixing, ngram_join, quality_rules, sharding
from fleetlens.llm.queries import SHARDS, vocabulary_path
from fleetlens.llm.rows import stored
from fleetlens.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.without_low_quality(docs, vocabulary_path())


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return ngram_join.without_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(base, "benchmark")))


def source_mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mix_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Shuffle the documents into equal shards."""
    return sharding.sharded(docs, SHARDS)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents in `base`; returns the sharded corpus."""
    docs = spark.read.parquet(table_path(base, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"corpus-{name.replace(' ', '-')}")
    return docs

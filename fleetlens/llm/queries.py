"""Corpus jobs: one function per operator over the tables in a folder, taking (spark, base).

`base` holds documents, labels, pages and benchmark as `<name>.parquet`. Each job applies its operator to
the whole table with production settings and returns compact columns; the operators themselves also
return texts, spans, evidence and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    decontamination, html_text, mixing, ngram_join, periodic_runs, pii, quality_rules, resampling, sharding, simhash,
    token_alignment, toxicity, warc,
)
from fleetlens.llm.rows import labelled_sample, stored, with_row_numbers
from fleetlens.session import run_folder
from fleetlens.sources.tables import table_path

SHARDS = 24
TARGET_SAMPLE = 20_000
VOCABULARY_FILE = "piece_bpe_32k.model"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def vocabulary_path() -> str:
    """The byte-fallback vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the pattern matches, and all spans."""
    found = pii.personal_data(with_row_numbers(_table(spark, base, "documents")))
    kinds = F.array(*map(F.lit, pii.KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == pii.KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda s: s["kind"] < pii.KINDS.index("term"))
    return found.select(
        "doc_id", *map(count, pii.PATTERNS), F.sha2(joined(base_spans), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class and number of links of each document."""
    found = ngram_join.near_duplicates(with_row_numbers(_table(spark, base, "documents")))
    return found.select("doc_id", "class_id", "n_links")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain a benchmark item, as it is or with other values."""
    found = decontamination.leaks(with_row_numbers(_table(spark, base, "documents")), _table(spark, base, "benchmark"))
    return found.select("doc_id", "item_id", "coverage", "consistency")


def page_captures(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and list what each page's capture holds."""
    path = run_folder(spark, "page-archives")
    warc.write_archives(_table(spark, base, "pages"), path)
    fields = F.col("metadata.block").cast("string")
    found = stored(warc.captures(warc.read_records(spark, path)).select(
        "capture_id", F.nullif(F.regexp_extract(fields, r"(?m)^page-id: (-?[0-9]+)\r?$", 1), F.lit("")).cast("bigint").alias("page_id"),
        F.regexp_extract(fields, r"(?m)^payload-bytes: ([0-9]+)\r?$", 1).cast("bigint").alias("payload_bytes"),
        "response.payload_digest", F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("original"),
    ), "page-captures")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    revisits = found.where(F.col("original").isNotNull())
    originals = found.join(revisits.select(F.col("original").alias("capture_id")).distinct(), "capture_id", "left_semi").select(
        F.col("capture_id").alias("original"), F.col("page_id").alias("refers_to")
    )
    others = found.where(F.col("original").isNull()).select(*columns, F.lit(None).cast("bigint").alias("refers_to"))
    return revisits.join(originals, "original", "left").select(*columns, "refers_to").union(others)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the labels, by hash of doc_id, is held out."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    index = toxicity.fit(docs, _table(spark, base, "labels").where(~held_out))
    score = F.col("toxicity.score")
    return toxicity.scored(docs, index).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of each page."""
    return html_text.extracted(_table(spark, base, "pages")).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def shard_places(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of each document in a shuffle into 24 shards that differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    return sharding.sharded(_table(spark, base, "documents"), SHARDS).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Repetition and tokeniser figures of each document, and whether it passes the quality rules."""
    docs = _table(spark, base, "documents").select("doc_id", "lang", "text")
    return quality_rules.judged(docs, vocabulary_path()).select("doc_id", "quality.*")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    found = mixing.mixed(with_row_numbers(_table(spark, base, "documents")))
    return found.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents drawn because they resemble those labelled as good."""
    sample = labelled_sample(_table(spark, base, "labels"), "quality", TARGET_SAMPLE)
    docs = _table(spark, base, "documents").select("doc_id", "text").join(sample, "doc_id", "left")
    return resampling.resampled(docs.withColumn("good", F.col("quality") == 1), "good")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in each of `docs`, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")
    )))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("run"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    length, period = F.col("run.length"), -F.col("run.period")
    return found.select(
        "doc_id", "n_runs", (-F.col("run.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )


def simhash_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of each document, and the component of documents with nearly the same one."""
    return simhash_components(_table(spark, base, "documents"))


def simhash_components(docs: DataFrame) -> DataFrame:
    """Fingerprints as 16 hexadecimal digits, with the components of `docs`."""
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return simhash.simhash_components(docs).select("doc_id", digits.alias("fingerprint"), "component_id")


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two vocabularies align in each document, and how usual its links are in the corpus."""
    return token_links(with_row_numbers(_table(spark, base, "documents")))


def token_links(docs: DataFrame) -> DataFrame:
    """Token groups of `docs` (with row numbers) as counts and a digest, with the corpus counts of their links."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY_FILE)
    found = token_alignment.aligned(docs, vocabulary, vocabulary_path())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = stored(found.withColumn("groups_sha256", digest).drop("groups"), "token-groups")
    return token_alignment.with_corpus_links(found).select(
        "doc_id", *token_alignment.COUNTS, "n_best", "count_sum", "groups_sha256"
    )

"""Choose raw documents that resemble a target text collection, by importance resampling.

Two bags of hashed word n-grams are counted, one over the target documents and one over all
documents. A document's weight is the ratio of its probabilities under the two models. Adding Gumbel
noise to the logarithm of the weight and taking the k largest sums draws k documents without
replacement, each in proportion to its weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import words as W
from fleetlens.llm.rows import stored

BUCKETS = 1 << 14
SMOOTHING = 1.0
EXACT_ROWS = 10_000


def _features(words: W.Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text each belongs to."""
    hashes = W.span_hashes(words.data, words.start, words.end)
    pairs, at = W.ngrams(words, hashes, 2)
    return (np.r_[hashes, pairs] % np.uint64(buckets)).astype(np.int64), np.r_[words.text, words.text[at]]


def ngram_counts(docs: DataFrame, target: str, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Counts of each bucket over all texts and over those where the boolean column `target` holds.

    Each task counts its own rows and hands on one row per bucket at most.
    """

    def count(batches):
        total = np.zeros((2, buckets), np.int64)
        for batch in batches:
            wanted = batch.column("wanted").fill_null(False).to_numpy(zero_copy_only=False)
            for first, last, words in W.blocks(batch.column("text")):
                found, text = _features(words, buckets)
                total[0] += np.bincount(found, minlength=buckets)
                total[1] += np.bincount(found[wanted[first:last][text]], minlength=buckets)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])], ["bucket", "raw", "target"])

    parts = docs.select("text", F.col(target).alias("wanted")).mapInArrow(count, "bucket bigint, raw bigint, target bigint")
    out = np.zeros((2, buckets), np.int64)
    for bucket, raw, chosen in parts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect():
        out[:, bucket] = raw, chosen
    return out[0], out[1]


def log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's probability in the target model over that in the raw model."""
    chance = [np.log((c + SMOOTHING) / (c.sum() + SMOOTHING * len(c))) for c in (target, raw)]
    return chance[0] - chance[1]


def _log_weight(ratios: np.ndarray):
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for _, _, words in W.blocks(texts):
            found, text = _features(words, len(ratios))
            parts.append(np.bincount(text, ratios[found], words.n_texts))
        return pa.array(np.concatenate(parts))

    return weigh


def kth_largest(df: DataFrame, value: str, k: int) -> float | None:
    """The k-th largest value of a column, from histograms that close in on it.

    Each pass counts the values in 1,000 equal steps and keeps the step that holds the k-th one;
    the last few thousand values, or a single repeated one, are looked at directly.
    """
    inside = df.select(F.col(value).alias("v")).where("v is not null")
    low, high, n = inside.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if not n:
        return None
    k = min(max(k, 1), n)
    while n > EXACT_ROWS and low < high:
        step = (high - low) / 1000
        slot = F.least(F.floor((F.col("v") - low) / step), F.lit(999))
        rows = inside.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        for row in sorted(rows, key=lambda r: -r["slot"]):
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high, n = row["low"], row["high"], row["n"]
        inside = inside.where(F.col("v").between(low, high))
    if low == high:
        return low
    return inside.orderBy(F.desc("v")).limit(k).agg(F.min("v")).first()[0]


def resampled(docs: DataFrame, target: str, keep: float | None = None, seed: int = 0, buckets: int = BUCKETS) -> DataFrame:
    """A sample of `docs` (doc_id, text) that resembles the rows where the boolean `target` holds.

    `keep` is the share of all documents to draw; without it, it is the share of targets among the
    rows where `target` is not NULL. Returns doc_id, log_weight and gumbel_key, one row for each
    drawn document. The noise comes from doc_id, text and seed, so reruns draw the same documents and
    repeated rows are drawn together; rows that tie at the last place are all kept.

    A NULL or empty text has no n-grams and so a log weight of 0. With no target rows both models are
    flat towards each other and the draw is uniform. An empty table gives an empty result.
    """
    raw, chosen = ngram_counts(docs, target, buckets)
    ratios = log_ratios(raw, chosen if chosen.any() else raw)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    weighed = stored(
        docs.select("doc_id", F.col(target).alias("wanted"), _log_weight(ratios)("text").alias("log_weight"), uniform.alias("u")).select(
            "doc_id", "wanted", "log_weight", (F.col("log_weight") - F.log(-F.log("u"))).alias("gumbel_key")
        ),
        "resampling-weights",
    )
    n, labelled, wanted = weighed.agg(F.count("*"), F.count("wanted"), F.sum(F.col("wanted").cast("int"))).first()
    share = keep if keep is not None else (wanted / labelled if wanted else 1.0)
    last = kth_largest(weighed, "gumbel_key", round(share * n))
    return weighed.where(F.col("gumbel_key") >= F.lit(last).cast("double")).select("doc_id", "log_weight", "gumbel_key")

"""Near-duplicate documents: a Jaccard self-join on sets of five-word shingles.

The join works in four steps:

1. Every text becomes a set of shingles. Texts with equal sets form one class at once, so copies
   are never compared with each other.
2. MinHash values, taken in bands, put classes that may be similar into common buckets. Connected
   buckets form clusters; no link can lie outside a cluster.
3. Inside a cluster, MinHash values are compared a few at a time. A pair is dropped as soon as the
   posterior probability that it reaches the threshold falls below the tolerance; the rest are
   verified on the full shingle sets. Clusters too large for one task are cut into blocks, and each
   pair of blocks is a task of its own. Only counts and a spanning forest leave a task.
4. Connected links form the final classes.

With the default bands a pair of exactly the threshold similarity misses every common bucket with
a probability of about 3 in a million, and less above it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import words as W
from fleetlens.llm.rows import connected_components, stored, with_row_numbers

BANDS, BAND_ROWS = 32, 5
STEP = 32
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1 << 20
SKETCH = "print bigint, n_shingles int, buckets array<bigint>"


def _hash_keys(n: int) -> tuple[np.ndarray, np.ndarray]:
    keys = W.mix(np.arange(1, 2 * n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return keys[:n], keys[n:] | np.uint64(1)


def shingle_sets(words: W.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in order, and the bounds of each text's part.

    A text with fewer words than a shingle has all its words as its one shingle.
    """
    hashes = W.span_hashes(words.data, words.start, words.end)
    grams, at = W.ngrams(words, hashes, size)
    text = words.text[at]
    bounds = words.bounds()
    lengths = np.diff(bounds)
    few = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(few):
        whole = np.array([_fold(hashes[bounds[i] : bounds[i + 1]]) for i in few], np.uint64)
        grams, text = np.concatenate([grams, whole]), np.concatenate([text, few])
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[new], text[new]
    return grams, np.searchsorted(text, np.arange(words.n_texts + 1))


def _fold(hashes: np.ndarray) -> int:
    total = len(hashes)
    for h in hashes.tolist():
        total = (total * 0xD6E8FEB86659FD93 + h) % (1 << 64)
    return total


def minhashes(grams: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """`n` MinHash values of 32 bits for each set; empty sets get the largest value."""
    out = np.full((len(bounds) - 1, n), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        flips, factors = _hash_keys(n)
        firsts = bounds[full]
        for k in range(n):
            values = (((grams ^ flips[k]) * factors[k]) >> np.uint64(32)).astype(np.uint32)
            out[full, k] = np.minimum.reduceat(values, firsts)
    return out


def _sketch(shingle: int, bands: int, band_rows: int):
    @F.arrow_udf(SKETCH_TYPE)
    def sketch(texts: pa.Array) -> pa.Array:
        prints, sizes, buckets = [], [], []
        for _, _, words in W.blocks(texts):
            grams, bounds = shingle_sets(words, shingle)
            sums = np.zeros(len(grams) + 1, np.uint64)
            np.cumsum(W.mix(grams + np.uint64(1)), out=sums[1:])
            size = np.diff(bounds)
            prints.append(W.mix(sums[bounds[1:]] - sums[bounds[:-1]] + size.astype(np.uint64)))
            sizes.append(size)
            low = minhashes(grams, bounds, bands * band_rows).astype(np.uint64).reshape(-1, bands, band_rows)
            key = np.arange(bands, dtype=np.uint64)[None, :] + np.uint64(1)
            for r in range(band_rows):
                key = W.mix(key * np.uint64(0xD6E8FEB86659FD93) + low[:, :, r])
            buckets.append(key)
        if not prints:
            return pa.array([], pa.struct([("print", pa.int64()), ("n_shingles", pa.int32()), ("buckets", pa.list_(pa.int64()))]))
        keys = np.concatenate(buckets).view(np.int64).ravel()
        lists = pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, bands, dtype=np.int32), keys)
        return pa.StructArray.from_arrays(
            [np.concatenate(prints).view(np.int64), np.concatenate(sizes).astype(np.int32), lists],
            ["print", "n_shingles", "buckets"],
        )

    return sketch


SKETCH_TYPE = f"struct<{SKETCH.replace(' ', ':').replace(',:', ',')}>"


def least_matches(threshold: float, tolerance: float, total: int) -> list[int]:
    """Fewest equal MinHash values, of the first 32, 64, ... `total`, that keep a pair alive.

    With a uniform prior, the similarity after m matches in n values follows Beta(m + 1, n - m + 1),
    so it reaches the threshold t with the probability that Binomial(n + 1, t) is at most m.
    """
    out = []
    for n in range(STEP, total + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def similar_pairs(
    grams: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (one of `left`, one of `right`) of sets whose Jaccard similarity reaches the threshold.

    Where both sides hold the same sets, each pair is found once.
    """
    total = BANDS * BAND_ROWS
    low = minhashes(grams, bounds, total)
    least = least_matches(threshold, tolerance, total)
    same = np.zeros((len(left), len(right)), np.uint8)
    for k in range(STEP):
        same += low[left, k][:, None] == low[right, k][None, :]
    i, j = np.nonzero(same >= least[0])
    matches = same[i, j].astype(np.int32)
    i, j = left[i], right[j]
    if left is right:
        i, j, matches = i[i < j], j[i < j], matches[i < j]
    for step in range(1, total // STEP):
        for k in range(step * STEP, (step + 1) * STEP):
            matches += low[i, k] == low[j, k]
        alive = matches >= least[step]
        i, j, matches = i[alive], j[alive], matches[alive]
    if not len(i):
        return i, j
    _, codes = np.unique(grams, return_inverse=True)
    size, inside, common = np.diff(bounds), np.zeros(codes.max() + 1, bool), np.empty(len(i), np.int64)
    firsts = np.flatnonzero(np.r_[True, i[1:] != i[:-1]])
    for a, b in zip(firsts, np.r_[firsts[1:], len(i)]):
        own, others = codes[bounds[i[a]] : bounds[i[a] + 1]], j[a:b]
        inside[own] = True
        hits = inside[np.concatenate([codes[bounds[x] : bounds[x + 1]] for x in others])]
        common[a:b] = np.add.reduceat(hits, np.r_[0, np.cumsum(size[others])[:-1]], dtype=np.int64)
        inside[own] = False
    near = common >= threshold * (size[i] + size[j] - common) - 1e-9
    return i[near], j[near]


def _forest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of `n` items the first item of its connected component."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if np.array_equal(label, before):
            return label


def _compare(shingle: int, threshold: float, tolerance: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        prints = table["print"].to_numpy()
        parts, bounds, n = [], [np.zeros(1, np.int64)], 0
        for _, _, words in W.blocks(table["text"]):
            grams, own = shingle_sets(words, shingle)
            parts.append(grams)
            bounds.append(own[1:] + n)
            n += len(grams)
        block = table["block"].to_numpy()
        side = np.flatnonzero(block == table["low"].to_numpy())
        other = side if table["low"][0] == table["high"][0] else np.flatnonzero(block == table["high"].to_numpy())
        i, j = similar_pairs(np.concatenate(parts), np.concatenate(bounds), side, other, threshold, tolerance)
        copies = table["copies"].to_numpy()
        links = np.bincount(i, copies[j], len(prints)) + np.bincount(j, copies[i], len(prints))
        out = np.unique(np.r_[i, j])
        return pa.table({"a": prints[out], "b": prints[_forest(len(prints), i, j)[out]], "links": links[out].astype(np.int64)})

    return compare


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle: int = 5, tolerance: float = 1e-6, row: str = "row_number"
) -> DataFrame:
    """Near-duplicate classes of `docs` (doc_id, text and the row number column `row`).

    Returns for each row: the row number, doc_id, class_id (smallest doc_id of its class), n_links
    (other rows whose text reaches the threshold; copies count one by one) and first_row (the
    smallest row number of its class, which is the one to keep).

    Words are compared as written. A NULL text, or one without a word, resembles nothing and forms
    its own class. Repeated rows and repeated doc_ids count as documents of their own; class_id is
    NULL where no row of a class has a doc_id. Other columns are ignored, and an empty table gives an
    empty result.
    """
    sketch = _sketch(shingle, BANDS, BAND_ROWS)
    docs = docs.select("doc_id", "text", F.col(row).alias("row"))
    prints = stored(docs.select("row", "doc_id", sketch("text").alias("s")).select("row", "doc_id", "s.*"), "shingle-prints")
    full = prints.where("n_shingles > 0")
    classes = stored(
        full.groupBy("print").agg(
            F.min("row").alias("row"), F.min("doc_id").alias("class_id"),
            F.count("*").alias("copies"), F.max("n_shingles").alias("n_shingles"),
        ),
        "shingle-classes",
    )
    keys = full.select("print", F.explode("buckets").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.min("print").alias("b"), F.max("print").alias("top")).where("b <> top")
    clusters = connected_components(keys.join(shared, "bucket").select(F.col("print").alias("a"), "b"))
    links = stored(_links(docs, classes, clusters, threshold, shingle, tolerance), "near-links")
    merged = connected_components(links.select("a", "b")).withColumnRenamed("node", "print")
    counts = links.groupBy(F.col("a").alias("print")).agg(F.sum("links").alias("links"))
    classes = classes.join(merged, "print", "left").join(counts, "print", "left")
    classes = classes.withColumn("component", F.coalesce("component", "print"))
    firsts = classes.groupBy("component").agg(F.min("row").alias("first_row"), F.min("class_id").alias("class_id"))
    classes = classes.drop("row", "class_id").join(firsts, "component").select(
        "print", "class_id", "first_row", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    alone = prints.where("n_shingles = 0").select(
        F.col("row").alias(row), "doc_id", F.col("doc_id").alias("class_id"),
        F.lit(0).cast("bigint").alias("n_links"), F.col("row").alias("first_row"),
    )
    return full.select("row", "doc_id", "print").join(classes, "print").select(
        F.col("row").alias(row), "doc_id", "class_id", "n_links", "first_row"
    ).union(alone)


def _links(docs, classes, clusters, threshold, shingle, tolerance) -> DataFrame:
    """Links inside each cluster, as (a, b, links): a is linked, in effect, to b and to `links` rows."""
    nodes = stored(
        clusters.withColumnRenamed("node", "print").join(classes, "print").select(
            "print", "component", "row", "copies", "n_shingles"
        ),
        "near-clusters",
    )
    sizes = nodes.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    nodes = nodes.join(sizes, "component")
    small = nodes.where("blocks = 1")
    load = small.agg(F.count("*"), F.sum("n_shingles")).first()
    packs = 1 + 2 * math.ceil(max(load[0] / BLOCK_TEXTS, (load[1] or 0) / BLOCK_SHINGLES))
    zero = F.lit(0).cast("bigint")
    small = small.select(
        "row", "print", "copies", F.pmod(F.xxhash64("component"), F.lit(packs)).alias("cell"),
        zero.alias("block"), zero.alias("low"), zero.alias("high"),
    )
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    large = nodes.where("blocks > 1").select(
        "row", "print", "copies", (-1 - F.abs(F.xxhash64("component") / 2).cast("bigint")).alias("cell"),
        own.alias("block"), F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("other"),
    ).select("row", "print", "copies", "cell", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    cells = small.union(large)
    return docs.select("row", "text").join(cells, "row").groupBy("cell", "low", "high").applyInArrow(
        _compare(shingle, threshold, tolerance), "a bigint, b bigint, links bigint"
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """`docs` with the first row of each near-duplicate class; columns stay as they are."""
    from fleetlens.llm.rows import unused_name

    row = unused_name(docs, "row_number")
    numbered = with_row_numbers(docs, row)
    found = near_duplicates(numbered, row=row, **options)
    return numbered.join(found.where(f"`{row}` <> first_row").select(row), row, "left_anti").select(*[f"`{c}`" for c in docs.columns])

"""Near-duplicate documents by SimHash fingerprints of 64 bits that differ in a few bits.

The pairs are found in five steps:

1. Every text becomes a fingerprint. Equal fingerprints are one node from here on, so copies are never
   compared with each other.
2. The 64 bits are cut into two more parts than may differ. Two near fingerprints agree in at least two
   parts, so each fingerprint goes to one bucket per pair of parts. With the usual two differing bits these
   are six buckets of 32 equal bits, in which few unrelated fingerprints meet, however large the corpus.
3. In each bucket stands a table of distances to pivots, a fixed set of reference fingerprints. By the
   triangle inequality, two fingerprints differ at least as much as their distances to any pivot. Rows are
   sorted by the first distance, so only close ones meet; a pair is dropped when any distance differs too much.
4. The survivors are compared bit by bit. Large buckets are cut into blocks, and each pair of blocks is a
   task of its own. Only a spanning forest of the links leaves a task.
5. Connected links form the components.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.ngram_join import _forest
from fleetlens.llm.rows import connected_components, stored
from fleetlens.llm.words import mix

SHINGLE, SEED, MAX_BITS = 3, 42, 2
PIVOTS = mix(np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BLOCK_ROWS, TASK_ROWS = 4096, 1 << 16
_STEP = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 for a text without words.

    A bit is set if more than half of the shingles' XXH64 values have it. Letters A to Z count as a to z.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.array([len(w) + 1 for w in words])) - 1
    starts = np.r_[0, ends[:-1] + 1]
    ends = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    ones = np.zeros(64, np.int64)
    for low in range(0, len(ends), _STEP):
        spans = zip(starts[low : low + _STEP].tolist(), ends[low : low + _STEP].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def near_pairs(prints: np.ndarray, bucket: np.ndarray, side: np.ndarray, across: bool, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in a common bucket whose fingerprints differ in at most `max_bits` bits.

    With `across`, only pairs with different values of `side` are looked for.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], bucket))
    prints, bucket, side, table = prints[order], bucket[order], side[order], table[order]
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    i = np.arange(len(prints))
    for step in range(1, len(prints)):
        i = i[: np.searchsorted(i, len(prints) - step)]
        i = i[(bucket[i] == bucket[i + step]) & (table[i + step, 0] - table[i, 0] <= max_bits)]
        if not len(i):
            break
        a = i[side[i] != side[i + step]] if across else i
        for pivot in range(1, len(PIVOTS)):
            a = a[np.abs(table[a, pivot] - table[a + step, pivot]) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        left.append(order[a])
        right.append(order[a + step])
    return np.concatenate(left), np.concatenate(right)


def _compare(max_bits: int):
    def compare(table: pa.Table) -> pa.Table:
        prints = table["print"].to_numpy()
        across = table["low"][0] != table["high"][0]
        i, j = near_pairs(prints.view(np.uint64), table["bucket"].to_numpy(), table["block"].to_numpy(), across, max_bits)
        out = np.unique(np.r_[i, j])
        return pa.table({"a": prints[out], "b": prints[_forest(len(prints), i, j)[out]]})

    return compare


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """A spanning forest of the links between distinct fingerprints, as (a, b)."""
    n_parts = max_bits + 2
    cuts = [64 * k // n_parts for k in range(n_parts + 1)]
    parts = [
        F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(cuts, cuts[1:])
    ]
    pairs = itertools.combinations(range(n_parts), 2)
    keys = F.array(*[F.xxhash64(F.lit(k), parts[a], parts[b]) for k, (a, b) in enumerate(pairs)])
    keyed = prints.select("print", F.explode(keys).alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    keyed = stored(keyed.join(sizes, "bucket"), "fingerprint-buckets")
    packs = 1 + (keyed.where(F.col("rows") <= BLOCK_ROWS).count() // TASK_ROWS)
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
    cells = keyed.select(
        "print", "bucket", F.when(blocks == 1, F.pmod("bucket", F.lit(packs))).otherwise(F.col("bucket")).alias("cell"),
        F.pmod(F.xxhash64("print"), blocks).alias("block"), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"),
        (blocks == 1).alias("is_pack"),
    ).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return cells.groupBy("is_pack", "cell", "low", "high").applyInArrow(_compare(max_bits), "a bigint, b bigint")


def simhash_components(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of each of `docs` (doc_id, text).

    Documents are linked if their fingerprints differ in at most `max_bits` bits. Returns doc_id, fingerprint
    (a bigint) and component_id, the smallest doc_id that can be reached over links; it is NULL where no
    row of a component has a doc_id.

    A NULL text, or one without a word, has the fingerprint 0 and is linked like any other; one with fewer
    words than a shingle has all its words as its one shingle. Repeated rows and doc_ids each get their own
    row. Other columns are ignored, and an empty table gives an empty result.
    """

    @F.arrow_udf("bigint")
    def prints_of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t) for t in texts.to_pylist()], pa.int64())

    docs = stored(docs.select("doc_id", prints_of("text").alias("print")), "fingerprints")
    distinct = stored(docs.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    merged = connected_components(_links(distinct.select("print"), max_bits)).withColumnRenamed("node", "print")
    nodes = distinct.join(merged, "print", "left").withColumn("component", F.coalesce("component", "print"))
    firsts = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = nodes.select("print", "component").join(firsts, "component").select("print", "component_id")
    return docs.join(found, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")

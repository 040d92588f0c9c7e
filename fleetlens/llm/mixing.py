"""Mix sources to target weights by hash thresholds, without sorting.

Each source has a word budget. Documents get a fixed random number from a hash, and a source takes
those below a threshold. The threshold comes from histograms: words are summed by source and hash
bucket, the bucket in which the budget ends is found, and only that bucket is split further, until
one hash value is left. A larger budget gives a higher threshold, so mixes are nested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.rows import stored, unused_name, with_row_numbers

BITS, LEVELS = 12, 5
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> F.Column:
    """Number of words in a text column; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: list[tuple[str | None, int]], weights: tuple[float, ...], share: float, most: float) -> dict:
    """Target of each source: `share` of all words, divided by weight.

    Sources take the weights in turn, by code point, NULL last. A target stops at `most` times the
    size of its source, and the rest goes to the others by weight until none is above.
    """
    order = sorted((name is None, name or "", size) for name, size in sizes)
    open_, targets = {}, {}
    for k, (null, name, size) in enumerate(order):
        open_[None if null else name] = (weights[k % len(weights)], most * size)
    left = min(share, most) * sum(size for *_, size in order)
    while open_:
        unit = left / sum(w for w, _ in open_.values())
        full = {s: top for s, (w, top) in open_.items() if w * unit >= top}
        if not full:
            targets |= {s: w * unit for s, (w, _) in open_.items()}
            break
        targets |= full
        left -= sum(full.values())
        open_ = {s: v for s, v in open_.items() if s not in full}
    return targets


def mixed(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, row: str = "row_number"
) -> DataFrame:
    """How often the mix takes each row of `docs` (doc_id, source, text and the row number column `row`).

    Returns the row number, doc_id, size (words), source_size, target (of the source, in words) and repeats.
    A source whose target is r times its size takes every document floor(r) times and those below
    its threshold once more; the words taken fall short of the target by less than one document.

    A NULL text has no words; a document without words is taken as its hash says and adds nothing.
    NULL is a source of its own. Repeated rows have different hashes, as these come from the row
    number. One small row per source and histogram bucket reaches the driver's plan; nothing else
    does. An empty table gives an empty result.
    """
    bits = BITS * LEVELS
    rows = stored(
        docs.select(
            F.col(row).alias("row"), "doc_id", F.col("source").alias("origin"), word_count("text").alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.col(row)), 64 - bits).alias("hash"),
        ),
        "mix-rows",
    )
    sizes = {r[0]: r[1] for r in rows.groupBy("origin").agg(F.sum("size")).collect()}
    targets = source_targets(list(sizes.items()), weights, share, most)
    times = {s: int(targets[s] // size) if size else 1 for s, size in sizes.items()}
    # What is left of each budget at the start of its boundary bucket, and that bucket's number.
    left = {s: int(targets[s] - times[s] * size) for s, size in sizes.items()}
    edge = dict.fromkeys(sizes, 0)
    for level in range(1, LEVELS + 1):
        shift = bits - BITS * level
        state = _by_source(docs, "left_over bigint, edge bigint", left, edge)
        inside = rows.join(state, F.col("origin").eqNullSafe(F.col("name"))).where(
            F.shiftright("hash", shift + BITS) == F.col("edge")
        )
        words = inside.groupBy("origin", "left_over", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("origin").orderBy("bucket"))
        over = words.withColumn("upto", upto).where("upto > left_over").groupBy("origin").agg(
            F.min_by(F.struct("bucket", F.expr("upto - words").alias("before")), "bucket").alias("first")
        )
        found = {r["origin"]: r["first"] for r in over.collect()}
        edge = {s: found[s]["bucket"] if s in found else edge[s] << BITS for s in sizes}
        left = {s: left[s] - found[s]["before"] if s in found else left[s] for s in sizes}
    plan = _by_source(docs, "source_size bigint, target double, times int, threshold bigint", sizes, targets, times, edge)
    once_more = (F.col("hash") < F.col("threshold")).cast("int")
    return rows.join(plan, F.col("origin").eqNullSafe(F.col("name"))).select(
        F.col("row").alias(row), "doc_id", "size", "source_size", "target", (F.col("times") + once_more).alias("repeats")
    )


def _by_source(docs: DataFrame, columns: str, *values: dict) -> DataFrame:
    """One row per source, small enough to send to every task."""
    rows = [(s, *(v[s] for v in values)) for s in values[0]]
    return F.broadcast(docs.sparkSession.createDataFrame(rows, f"name string, {columns}"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """`docs` as the mix takes them: each row repeated or left out; columns stay as they are."""
    row, repeats = unused_name(docs, "row_number"), unused_name(docs, "repeats")
    numbered = with_row_numbers(docs, row)
    taken = mixed(numbered, row=row, **options).where("repeats > 0").select(row, F.col("repeats").alias(repeats))
    copy = unused_name(docs, "copy_number")
    return numbered.join(taken, row).select(
        *[f"`{c}`" for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col(repeats))).alias(copy)
    ).drop(copy)

"""A reproducible shuffle of a table into equal shards, without sorting it.

A Feistel network permutes the global row numbers 0 to N - 1. Each row's new place follows from its
number, N and the seed alone: shard = place mod shards, slot = place div shards. So any row can be
found again by computing, and shards differ by one row at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.rows import unused_name, with_row_numbers
from fleetlens.llm.words import mix

ROUNDS = 6


def permute(numbers: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """Places of row numbers in the shuffle of `total` rows; a bijection of 0 to total - 1.

    The network works on the smallest even number of bits that holds every number, at most four
    times `total`; results outside the range are permuted again until they fall inside it.
    """
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed % (1 << 63)))
    places = numbers.astype(np.uint64)
    walking = np.arange(len(places))
    while len(walking):
        left, right = places[walking] >> half, places[walking] & mask
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & mask)
        places[walking] = (left << half) | right
        walking = walking[places[walking] >= np.uint64(total)]
    return places.astype(np.int64)


def place(number: Column, total: int, seed: int = 0) -> Column:
    """Column form of `permute`."""

    @F.pandas_udf("bigint")
    def places(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    return places(number)


def sharded(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """`docs` with two more columns: shard (0 to shards - 1) and slot (gapless from 0 in its shard).

    Reruns on the same files give the same places. Every row counts by its place in the table, so
    repeated rows, NULLs and texts of any length need no special case; an empty table stays empty.
    Where `docs` already has a column named shard or slot, it is replaced.
    """
    number = unused_name(docs, "row_number")
    place_name = unused_name(docs, "shuffled_row")
    numbered = with_row_numbers(docs, number)
    total = docs.count()
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    placed = numbered.select(*kept, place(F.col(number), total, seed).alias(place_name))
    return placed.select(
        *kept,
        (F.col(place_name) % shards).cast("int").alias("shard"),
        F.expr(f"`{place_name}` div {int(shards)}").alias("slot"),
    )

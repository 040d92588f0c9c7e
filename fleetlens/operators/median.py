"""Exact medians at scale.

``median(x)`` over raw rows merges every value into one buffer. ``median_of`` counts the rows in narrow
ranges of values instead, finds the range that holds the middle row, and looks closer into that one only.
Whole minutes below a day have a range each, so trip durations take one pass. ``median_by`` counts the rows
per distinct value and group and takes each group's median from those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGES_PER_DOUBLING = 1024
RANGES = 4096


def _histogram(values: DataFrame, bin_of: Column) -> list[tuple[int, float, float]]:
    """Number of rows, smallest and largest value of each range that has rows, in order."""
    rows = values.groupBy(bin_of.alias("bin")).agg(F.count("*"), F.min("value"), F.max("value")).collect()
    return [tuple(r[1:]) for r in sorted(rows)]


def _range_of(ranges: list[tuple[int, float, float]], rank: int) -> tuple[int, float, float]:
    """The range that holds the row of this rank: its rank in there, smallest and largest value."""
    for n, low, high in ranges:
        if rank < n:
            return rank, low, high
        rank -= n
    raise ValueError("the rows changed while their median was taken")


def _value_at(values: DataFrame, rank: int, low: float, high: float) -> float:
    """The value of this rank among those from ``low`` to ``high``."""
    while low < high:
        place = F.floor((F.col("value") - low) / (high - low) * RANGES)
        inside = values.where(F.col("value").between(low, high))
        rank, low, high = _range_of(_histogram(inside, F.least(place, F.lit(RANGES - 1))), rank)
    return low


def median_of(df: DataFrame, value: str) -> float | None:
    """Exact median of ``value`` (mean of the two middle values for an even count); None if empty.

    NULL and NaN are left out.
    """
    values = df.select(F.col(value).cast("double").alias("value")).where("value IS NOT NULL AND NOT isnan(value)")
    size = F.signum("value") * F.log2(1 + F.abs("value"))
    ranges = _histogram(values, F.floor(size * RANGES_PER_DOUBLING))
    total = sum(n for n, _, _ in ranges)
    if not total:
        return None
    places = {_range_of(ranges, rank) for rank in ((total - 1) // 2, total // 2)}
    middle = [_value_at(values, *place) for place in places]
    return sum(middle) / len(middle)


def median_by(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group of ``keys``, one row per group."""
    freq = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    return freq.groupBy(*keys).agg(F.percentile(F.col(value), F.lit(0.5), F.col("__n")).alias(out))

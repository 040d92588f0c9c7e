"""Tolerant loads: load every row that fits the target types, set the rest aside with a reason.

Each rule is a column predicate, so checking a row costs nothing beyond the
scan that loads it, and a bad row never stops the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Target:
    """Typed target of a tolerant load.

    ``required``: columns that may not be NULL. ``numeric``: column to target
    type; a non-NULL value that does not fit its type is an overflow.
    ``rounded_even``: numeric columns rounded half-even to a whole number
    before the cast. ``max_chars``: text columns with a length limit in Unicode
    code points.
    """

    required: tuple[str, ...]
    numeric: dict[str, str]
    rounded_even: tuple[str, ...] = ()
    max_chars: dict[str, int] | None = None


def _typed(c: str, target: Target) -> Column:
    src = F.rint(F.col(c)) if c in target.rounded_even else F.col(c)
    return src.try_cast(target.numeric[c])


def check_rows(df: DataFrame, target: Target) -> DataFrame:
    """Add ``loaded`` and ``reason`` ('null_key', 'overflow', 'too_long', first failing rule)."""
    null_key = F.lit(False)
    for c in target.required:
        null_key = null_key | F.col(c).isNull()
    overflow = F.lit(False)
    for c in target.numeric:
        overflow = overflow | (F.col(c).isNotNull() & _typed(c, target).isNull())
    too_long = F.lit(False)
    for c, n in (target.max_chars or {}).items():
        too_long = too_long | F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
    reason = (
        F.when(null_key, "null_key").when(overflow, "overflow").when(too_long, "too_long").otherwise(F.lit(None))
    )
    return df.withColumn("reason", reason).withColumn("loaded", F.col("reason").isNull())


def typed_rows(checked: DataFrame, target: Target) -> DataFrame:
    """Loaded rows cast to the target types (other columns unchanged)."""
    ok = checked.filter(F.col("loaded")).drop("loaded", "reason")
    return ok.withColumns({c: _typed(c, target) for c in target.numeric})

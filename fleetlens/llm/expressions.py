"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once per row.

    An expression that a lambda function mentions would otherwise be computed again for each element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


STEPS = 256
PIECE = 1024


def gathered(items: Column, element: str, step: Callable[[Column, Column], Column]) -> Column:
    """All that `step(at, item)` adds, item by item, as one array of the type `element`.

    A step returns a struct of the next `at`, an integer that starts at 0, and `out`, an array. Appending
    copies an array, so the items are taken in blocks and the time grows with their number, not its square.
    """
    empty = F.array().cast(f"array<{element}>")

    def add(done: Column, item: Column) -> Column:
        return let(step(done["at"], item), lambda new: F.struct(new["at"].alias("at"), F.concat(done["out"], new["out"]).alias("out")))

    def add_block(done: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(done["at"].alias("at"), empty.alias("out")), add)
        return let(own, lambda new: F.struct(new["at"].alias("at"), F.concat(done["out"], F.array(new["out"])).alias("out")))

    def in_blocks(items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(STEPS))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{element}>>").alias("out"))
        return F.aggregate(F.transform(firsts, lambda i: F.slice(items, i, STEPS)), start, add_block, lambda done: F.flatten(done["out"]))

    return let(items, in_blocks)


def pieces(text: Column) -> Column:
    """A text in pieces of 1,024 characters, for `cut`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def cut(pieces: Column, start: Column, end: Column) -> Column:
    """Characters `start` to `end` (exclusive, from 0) of a text in pieces, read from the pieces they lie in only."""
    first = F.floor(start / PIECE).cast("int")
    parts = F.slice(pieces, first + 1, F.floor(F.greatest(end - 1, start) / PIECE).cast("int") - first + 1)
    return F.when(end > start, F.substring(F.array_join(parts, ""), start % PIECE + 1, end - start)).otherwise("")

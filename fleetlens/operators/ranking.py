"""Distributed global ranking.

``rank() OVER (ORDER BY x)`` without ``PARTITION BY`` pulls every row into one task. ``global_rank``
ranks the distinct values instead, each with its number of rows: they are range-partitioned once and
stored, so that every later step sees the same partitions. A value shared by most rows is a single row
there. The rows then look up the rank of their value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_dir

_TMP = "__rank_"


def global_rank(
    df: DataFrame,
    value: str,
    out: str = "rank",
    ascending: bool = True,
    nulls_last: bool = True,
) -> DataFrame:
    """Add ``out`` = SQL ``RANK()`` over the whole table ordered by ``value``.

    Ties share a rank and leave gaps; NULLs tie with each other and sort last
    (or first) as asked.
    """
    v, n, part = F.col(f"{_TMP}value"), F.col(f"{_TMP}n"), F.col(f"{_TMP}part")
    null_rank = v.isNull() if nulls_last else v.isNotNull()
    order = [null_rank.asc(), v.asc() if ascending else v.desc()]
    checkpoint_dir(df.sparkSession)
    counts = df.groupBy(F.col(value).alias(f"{_TMP}value")).agg(F.count(F.lit(1)).alias(f"{_TMP}n"))
    ranged = counts.repartitionByRange(*order).withColumn(f"{_TMP}part", F.spark_partition_id()).checkpoint()
    start = Window.unboundedPreceding
    # One row per partition, so this window and the broadcast are bounded by the partition count.
    offsets = ranged.groupBy(part).agg(F.sum(n).alias(f"{_TMP}size")).select(
        part, F.coalesce(F.sum(f"{_TMP}size").over(Window.orderBy(part).rowsBetween(start, -1)), F.lit(0)).alias(f"{_TMP}offset")
    )
    local = F.coalesce(F.sum(n).over(Window.partitionBy(part).orderBy(*order).rowsBetween(start, -1)), F.lit(0))
    ranks = ranged.withColumn(f"{_TMP}local", local).join(F.broadcast(offsets), f"{_TMP}part").select(
        v, (F.col(f"{_TMP}local") + F.col(f"{_TMP}offset") + 1).alias(out)
    )
    return df.join(ranks, F.col(value).eqNullSafe(v)).drop(v)

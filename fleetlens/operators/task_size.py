"""Tasks that hold a bounded number of rows.

Spark merges small shuffle partitions until they reach a number of compressed bytes. Rows that compress well
then meet by the million in one task, whose sorts and hash tables take gigabytes. Partitions counted by
rows keep a task's memory the same, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def task_count(rows: DataFrame) -> int:
    """Number of tasks that share ``rows``: one per ROWS_PER_TASK, and at least one per core."""
    return max(-(-rows.count() // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)


def join_by_rows(rows: DataFrame, other: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` in tasks of about ROWS_PER_TASK of ``rows``; the result stays clustered by ``key``."""
    n = task_count(rows)
    return rows.repartition(n, key).join(other.repartition(n, key), key, how)

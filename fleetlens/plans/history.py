"""The warehouse's dimensions as they stood after each load of the last 30 days.

A load stores only the members that no earlier load brought, as a partition of its own. The members after a
load are therefore those whose first load is not later, and nothing is stored twice. A second, small table
lists the loads whose state may still be read; it is rewritten by each load, without the expired ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.state_table import StateTable, path_exists

# The one customer that every load brings.
DEFAULT_MEMBER = ("customer", 1)

# Days of history a reader may go back from the latest load.
RETENTION_DAYS = 30

MEMBER_DDL = "dimension string, member_id bigint"


def _members_path(root: str) -> str:
    return f"{root}/dimension_history"


def _loads(root: str) -> StateTable:
    """Loads whose dimensions may be read, as a table of one part."""
    return StateTable(
        f"{root}/dimension_loads", "etl_batch_id bigint, load_date date, run bigint", ("etl_batch_id",), ("run",), lambda: F.lit("all")
    )


def _stored_members(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"{MEMBER_DDL}, first_batch_id bigint").parquet(_members_path(root))


def _first_batches(fact: DataFrame) -> DataFrame:
    """Each member of the fact's rows, with the lowest batch that holds it."""
    own = [
        F.struct(F.lit(dim).alias("dimension"), F.col(f"{dim}_key").alias("member_id")) for dim in ("vehicle", "driver", "route")
    ]
    rows = fact.select("etl_batch_id", F.explode(F.array(*own)).alias("m")).filter(F.col("m.member_id").isNotNull())
    return rows.groupBy("m.dimension", "m.member_id").agg(F.min("etl_batch_id").alias("first_batch_id"))


def _list_loads(spark: SparkSession, root: str, dates: dict[int, dt.date]) -> None:
    """Add loads to the readable ones and drop those that are too old by now."""
    loads = _loads(root)
    known = loads.read(spark).collect() if path_exists(spark, loads.path) else []
    run = 1 + max((r["run"] for r in known), default=-1)
    newest = max([*dates.values(), *(r["load_date"] for r in known)])
    oldest = newest - dt.timedelta(days=RETENTION_DAYS)
    rows = [(batch, date, run) for batch, date in dates.items() if date >= oldest]
    loads.update(spark.createDataFrame(rows, loads.ddl), run, keep=F.col("load_date") >= F.lit(oldest))


def record_load(spark: SparkSession, root: str, fact: DataFrame, batch_id: int, load_date: dt.date) -> None:
    """Store the members that batch ``batch_id`` (rows ``fact``) brought; running it again replaces them."""
    mine = _first_batches(fact).select("dimension", "member_id").union(spark.createDataFrame([DEFAULT_MEMBER], MEMBER_DDL))
    if path_exists(spark, _members_path(root)):
        earlier = _stored_members(spark, root).filter(F.col("first_batch_id") < batch_id)
        mine = mine.join(earlier.select("dimension", "member_id"), ["dimension", "member_id"], "left_anti")
    mine.coalesce(1).write.mode("overwrite").parquet(f"{_members_path(root)}/first_batch_id={batch_id}")
    _list_loads(spark, root, {batch_id: load_date})


def record_backfill(spark: SparkSession, root: str, fact: DataFrame, dates: dict[int, dt.date]) -> None:
    """Store the members of many batches at once, each with the first batch that brought it."""
    if not dates:
        return
    default = spark.createDataFrame([(*DEFAULT_MEMBER, min(dates))], f"{MEMBER_DDL}, first_batch_id bigint")
    _first_batches(fact).union(default).repartition("first_batch_id").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("first_batch_id").parquet(_members_path(root))
    _list_loads(spark, root, dates)


def dimensions_as_of_batches(spark: SparkSession, root: str) -> DataFrame:
    """Members after every readable load: ``etl_batch_id, dimension, member_id, first_batch_id``."""
    loads = sorted(r["etl_batch_id"] for r in _loads(root).read(spark).collect())
    members = _stored_members(spark, root).groupBy("dimension", "member_id").agg(F.min("first_batch_id").alias("first_batch_id"))
    batches = F.array(*[F.lit(b).cast("bigint") for b in loads])
    return members.select(
        F.explode(F.filter(batches, lambda b: b >= F.col("first_batch_id"))).alias("etl_batch_id"),
        "dimension", "member_id", "first_batch_id",
    )


def dimensions_as_of(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Members after load ``batch_id``; none if that load is older than the retention."""
    return dimensions_as_of_batches(spark, root).filter(F.col("etl_batch_id") == batch_id)

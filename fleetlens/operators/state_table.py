"""Tables that keep the latest row per key, and rewrite only the parts that a batch touches.

The rows are dealt into parts, by a hash of the key or by time, and each part has two slots. A batch joins
the rows of the parts it touches with its own and writes them into the slot that is not in use; all other
parts stay as they are. The rows carry the number of the batch that wrote them, and the higher one tells
which slot is in use. A batch that is run again after a failure starts from what the batches before it
left, so it can neither lose nor repeat an update.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def latest_by(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Per ``keys``, the ``values`` of the row that is last by ``order``, combined before the shuffle."""
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*keys).agg(picked.alias("__last")).select(*keys, *[F.col(f"__last.{v}").alias(v) for v in values])


def hash_part(key: str, parts: int) -> Callable[[], Column]:
    """A fixed number of parts by a hash of the key; a store must always be used with the same number."""
    return lambda: F.pmod(F.xxhash64(key), F.lit(parts)).cast("string")


@dataclass(frozen=True)
class StateTable:
    """The last row by ``order`` for each combination of ``keys``; ``part`` names the part of a row's key."""

    path: str
    ddl: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    part: Callable[[], Column]

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{self.ddl}, batch_id bigint, part string, slot int").parquet(self.path)

    @staticmethod
    def _in_use(rows: DataFrame) -> DataFrame:
        """(part, slot) of each part's newest slot."""
        written = rows.groupBy("part", "slot").agg(F.max("batch_id").alias("batch_id"))
        return written.groupBy("part").agg(F.max_by("slot", "batch_id").alias("slot"))

    def update(self, rows: DataFrame, batch_id: int, keep: Column | None = None) -> list[str]:
        """Fold the rows of a batch into the table; returns the parts that were written.

        With ``keep``, other rows of these parts are left out from now on.
        """
        spark = rows.sparkSession
        columns = StructType.fromDDL(self.ddl).names
        rows = rows.select(*columns).withColumn("part", self.part()).checkpoint()
        touched = sorted(r["part"] for r in rows.select("part").distinct().collect())
        slots: dict[str, int] = {}
        if touched and path_exists(spark, self.path):
            before = self._stored(spark).where(F.col("part").isin(touched) & (F.col("batch_id") < batch_id))
            slots = {r["part"]: r["slot"] for r in self._in_use(before).collect()}
            used = F.concat_ws("/", "part", "slot").isin([f"{p}/{s}" for p, s in slots.items()])
            rows = rows.unionByName(before.where(used).select(*columns, "part"))
        last = latest_by(rows, ["part", *self.keys], list(self.order), [c for c in columns if c not in self.keys])
        last = last if keep is None else last.where(keep)
        free = F.when(F.col("part").isin([p for p, s in slots.items() if s == 0]), 1).otherwise(0)
        last.repartition("part").select(*columns, F.lit(batch_id).cast("bigint").alias("batch_id"), "part", free.alias("slot")).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("part", "slot").parquet(self.path)
        return touched

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, one per key."""
        rows = self._stored(spark)
        return rows.join(F.broadcast(self._in_use(rows)), ["part", "slot"]).select(*StructType.fromDDL(self.ddl).names)

    def read_for(self, wanted: DataFrame) -> DataFrame:
        """The rows of all parts that hold a key of ``wanted``; other parts are not read."""
        parts = [r["part"] for r in wanted.select(self.part().alias("part")).distinct().collect()]
        rows = self._stored(wanted.sparkSession).where(F.col("part").isin(parts))
        return rows.join(F.broadcast(self._in_use(rows)), ["part", "slot"]).select(*StructType.fromDDL(self.ddl).names)

"""Reading the operational and telemetry tables.

Every table lives at ``<base>/<name>.parquet`` and is read with the schema
declared in :mod:`fleetlens.sources.schemas`, so column pruning and filter
pushdown reach the Parquet scan and a file never changes a job's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetlens.sources.schemas import SCHEMAS, schema as declared_schema

# Older extracts name the trip times departure_time and arrival_time.
LEGACY_NAMES = {
    "trips": {"departure_datetime": "departure_time", "arrival_datetime": "arrival_time"},
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table under ``base`` with its declared schema.

    Trips written with the legacy time column names are read as well: both
    spellings are declared and the one present is kept under the canonical name.
    """
    schema = declared_schema(name)
    legacy = LEGACY_NAMES.get(name, {})
    if not legacy:
        return spark.read.schema(schema).parquet(table_path(base, name))
    extra = [StructField(old, schema[new].dataType, True) for new, old in legacy.items()]
    wide = StructType(list(schema.fields) + extra)
    df = spark.read.schema(wide).parquet(table_path(base, name))
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.col(legacy[f.name])).alias(f.name) if f.name in legacy else F.col(f.name)
            for f in schema.fields
        ]
    )


class Tables:
    """Lazy accessor for the tables under one base folder: ``Tables(spark, base).trips``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)


def one_per_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per ``key`` for tables whose rows equal in ``key`` are exact copies.

    Projects ``columns`` (all if none) first, so the de-duplicating shuffle moves
    only the columns the caller needs; a map-side partial aggregate removes
    copies before the shuffle.
    """
    cols = list(dict.fromkeys([key, *columns])) if columns else df.columns
    return df.select(*cols).dropDuplicates([key])

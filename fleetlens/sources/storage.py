"""Moving tables between stores: migration, batched appends, cold archives, raw staging and layouts.

Every writer here is a distributed DataFrame write; nothing passes through the
driver. Copies that must appear all at once are written to a new folder and
then published by pointing a catalog table at it, a single metadata change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.schemas import OPERATIONAL_TABLES, schema


def publish_folder(spark: SparkSession, table: str, folder: str, fmt: str = "parquet") -> None:
    """Point catalog table ``table`` at ``folder`` (created if missing) in one metadata operation."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING {fmt} LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {table}")


# ---------------------------------------------------------------- migration


def migrate_tables(
    spark: SparkSession, sources: dict[str, DataFrame], database: str, root: str, version: str
) -> DataFrame:
    """Copy the operational tables in foreign-key order, one at a time, and reconcile row counts.

    Each table is written completely to ``<root>/<table>/v=<version>`` before
    its catalog table is switched to it, and before the next table starts.
    Running again with a new version replaces the copies.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    rows = []
    for position, name in enumerate(OPERATIONAL_TABLES, start=1):
        folder = f"{root}/{name}/v={version}"
        sources[name].write.mode("errorifexists").parquet(folder)
        publish_folder(spark, f"{database}.{name}", folder)
        source_rows = sources[name].count()
        target_rows = spark.table(f"{database}.{name}").count()
        rows.append((name, position, source_rows, target_rows, source_rows == target_rows))
    return spark.createDataFrame(
        rows, "table_name string, position int, source_rows bigint, target_rows bigint, matched boolean"
    )


# ---------------------------------------------------------------- batched appends


def append_by_day(trips: DataFrame, deliveries: DataFrame, trips_path: str, deliveries_path: str) -> None:
    """Append trips and deliveries as day batches, every day's parents before any children.

    Each departure day is its own ``load_day`` partition. One distributed write per
    table (trips, then deliveries) appends all days that it is given, so a daily job
    passes one day and a first load passes them all. Deliveries of unknown trips form
    one last batch with a NULL ``load_day``.
    """
    day = F.to_date("departure_datetime")
    # Ranges of day and id keep a day in few files, and still spread a large day over several tasks.
    trips.withColumn("load_day", day).repartitionByRange("load_day", "trip_id").write.mode("append").partitionBy(
        "load_day"
    ).parquet(trips_path)
    trip_days = trips.select("trip_id", day.alias("load_day")).dropDuplicates(["trip_id"])
    deliveries.join(trip_days, "trip_id", "left").select(*deliveries.columns, "load_day").repartitionByRange(
        "load_day", "delivery_id"
    ).write.mode("append").partitionBy("load_day").parquet(deliveries_path)


def read_appended(spark: SparkSession, path: str, name: str) -> DataFrame:
    cols = [f.name for f in schema(name).fields]
    return spark.read.parquet(path).select(*[F.col(c).cast(schema(name)[c].dataType) for c in cols])


# ---------------------------------------------------------------- cold archive

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    # NULL is written as the token \N (as in PostgreSQL COPY), so it stays apart from the empty string.
    # A text that starts with a backslash gets a second one, so it cannot be taken for that token.
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def archive_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header; NULL is written as \\N and the empty string as ""."""
    marked = [
        F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(F.col(c)).alias(c) if kind == "string" else F.col(c)
        for c, kind in df.dtypes
    ]
    df.select(*marked).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_archive(spark: SparkSession, path: str, name: str) -> DataFrame:
    df = spark.read.schema(schema(name)).options(**CSV_OPTIONS).csv(path)
    return df.select(*[
        F.when(F.startswith(c, F.lit("\\")), F.substring(c, 2, 1 << 30)).otherwise(F.col(c)).alias(c) if kind == "string" else F.col(c)
        for c, kind in df.dtypes
    ])


def archive_json(df: DataFrame, path: str) -> None:
    """Write a table as JSON lines, keeping NULL fields."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_json_archive(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(schema(name)).options(**JSON_OPTIONS).json(path)


def content_digest(df: DataFrame) -> tuple[int, int]:
    """Number of rows and a sum of row hashes; equal for tables with the same rows in any order."""
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)


def require_same_rows(copy: DataFrame, source: DataFrame, name: str) -> None:
    """Raise if an archive, as read back, does not hold exactly the rows of its source."""
    found, wanted = content_digest(copy), content_digest(source.select(*copy.columns))
    if found != wanted:
        raise ValueError(f"archive of {name} differs from its source: {found[0]} rows read back, {wanted[0]} written")


# ---------------------------------------------------------------- raw staging


def render_json_lines(rows: DataFrame) -> DataFrame:
    """One JSON object per row, NULLs as JSON null and times to the microsecond, in a ``value`` column."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": CSV_OPTIONS["timestampNTZFormat"]}
    return rows.select(F.to_json(F.struct(*rows.columns), options).alias("value"))


def stage_raw(lines: DataFrame, load_timestamp: dt.datetime) -> DataFrame:
    """Parse raw JSON lines into ``(delivery_id, raw_data variant, load_timestamp)``; bad lines keep NULL."""
    raw = F.try_parse_json(F.col("value"))
    return lines.select(
        F.try_variant_get(raw, "$.delivery_id", "bigint").alias("delivery_id"),
        raw.alias("raw_data"),
        F.lit(load_timestamp).cast("timestamp_ntz").alias("load_timestamp"),
    )


# ---------------------------------------------------------------- layouts


def write_trip_layout(trips: DataFrame, table: str, path: str, buckets: int) -> None:
    """Trips partitioned by departure month ('YYYY-MM') and clustered by trip_id, as a catalog table.

    A read of one month opens only that month's files, and each file is sorted by departure time, so Parquet
    statistics narrow it further. Joins with deliveries in as many buckets need no shuffle.
    """
    trips.withColumn("departure_month", F.date_format("departure_datetime", "yyyy-MM")).repartition(
        buckets, "trip_id"
    ).write.mode("overwrite").option("path", path).partitionBy("departure_month").bucketBy(buckets, "trip_id").sortBy(
        "departure_datetime"
    ).saveAsTable(table)


def write_delivery_buckets(spark: SparkSession, deliveries: DataFrame, table: str, path: str, buckets: int) -> None:
    """Deliveries clustered by trip_id into a fixed number of buckets (a bucketed catalog table).

    Joins with trips bucketed the same way then need no shuffle.
    """
    deliveries.repartition(buckets, "trip_id").write.mode("overwrite").option("path", path).bucketBy(buckets, "trip_id").sortBy(
        "trip_id"
    ).saveAsTable(table)


def write_delivered_subset(deliveries: DataFrame, path: str) -> None:
    """Completed deliveries, once each, range-ordered by delivery time and sorted within files."""
    done = deliveries.filter(
        (F.col("delivery_status") == "delivered") & F.col("delivered_datetime").isNotNull()
    ).dropDuplicates(["delivery_id"])
    done.repartitionByRange("delivered_datetime").sortWithinPartitions("delivered_datetime").write.mode(
        "overwrite"
    ).parquet(path)

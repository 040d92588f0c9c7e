"""Data-quality checks and profiling of the operational tables.

Each check returns one row, ``violations``, counted with a distributed
aggregate; the report stacks the checks, and a failing check is reported,
never raised.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.schemas import OPERATIONAL_TABLES

log = logging.getLogger(__name__)


def _violations(count: F.Column) -> F.Column:
    return count.cast("bigint").alias("violations")


def orphan_trips(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Trips whose vehicle is NULL or unknown (an anti join keeps NULL keys)."""
    return (
        trips.select("trip_id", "vehicle_id")
        .join(vehicles.select("vehicle_id"), "vehicle_id", "left_anti")
        .agg(_violations(F.count(F.lit(1))))
    )


ORPHAN_TRIPS_SQL = """
SELECT count(*)::BIGINT AS violations FROM trips t
WHERE t.vehicle_id IS NULL OR NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = t.vehicle_id)
"""


def orphan_deliveries(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Deliveries, once per delivery_id, whose trip is NULL or unknown."""
    return (
        deliveries.select("delivery_id", "trip_id")
        .join(trips.select("trip_id"), "trip_id", "left_anti")
        .agg(_violations(F.count_distinct("delivery_id")))
    )


ORPHAN_DELIVERIES_SQL = """
SELECT count(DISTINCT delivery_id)::BIGINT AS violations FROM deliveries d
WHERE d.trip_id IS NULL OR NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = d.trip_id)
"""


def arrival_before_departure(trips: DataFrame) -> DataFrame:
    """Trips with a recorded arrival strictly before departure."""
    return trips.agg(_violations(F.count_if(F.col("arrival_datetime") < F.col("departure_datetime"))))


ARRIVAL_BEFORE_DEPARTURE_SQL = """
SELECT count(*)::BIGINT AS violations FROM trips WHERE arrival_datetime < departure_datetime
"""


def overweight_trips(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Trips whose load exceeds the capacity of their (known) vehicle."""
    return (
        trips.select("vehicle_id", "total_weight_kg")
        .join(vehicles.select("vehicle_id", "capacity_kg"), "vehicle_id")
        .agg(_violations(F.count_if(F.col("total_weight_kg") > F.col("capacity_kg"))))
    )


OVERWEIGHT_TRIPS_SQL = """
SELECT count(*)::BIGINT AS violations FROM trips t JOIN vehicles v ON t.vehicle_id = v.vehicle_id
WHERE t.total_weight_kg > v.capacity_kg
"""


def missing_tracking(deliveries: DataFrame) -> DataFrame:
    """Deliveries, once per delivery_id, whose tracking number is NULL or empty."""
    tn = F.col("tracking_number")
    return deliveries.filter(tn.isNull() | (tn == "")).agg(_violations(F.count_distinct("delivery_id")))


MISSING_TRACKING_SQL = """
SELECT count(DISTINCT delivery_id)::BIGINT AS violations FROM deliveries
WHERE tracking_number IS NULL OR tracking_number = ''
"""

CHECKS = ["orphan_trips", "orphan_deliveries", "arrival_before_departure", "overweight_trips", "missing_tracking"]


def quality_report(trips: DataFrame, vehicles: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The five checks as ``(check, violations, passed)`` rows."""
    parts = {
        "orphan_trips": orphan_trips(trips, vehicles),
        "orphan_deliveries": orphan_deliveries(deliveries, trips),
        "arrival_before_departure": arrival_before_departure(trips),
        "overweight_trips": overweight_trips(trips, vehicles),
        "missing_tracking": missing_tracking(deliveries),
    }
    stacked = None
    for name in CHECKS:
        part = parts[name].select(F.lit(name).alias("check"), "violations")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.withColumn("passed", F.col("violations") == 0)


QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check, violations, violations = 0 AS passed FROM ({sql})"
    for name, sql in [
        ("orphan_trips", ORPHAN_TRIPS_SQL),
        ("orphan_deliveries", ORPHAN_DELIVERIES_SQL),
        ("arrival_before_departure", ARRIVAL_BEFORE_DEPARTURE_SQL),
        ("overweight_trips", OVERWEIGHT_TRIPS_SQL),
        ("missing_tracking", MISSING_TRACKING_SQL),
    ]
)


def quality_verdict(report: DataFrame) -> bool:
    """True only if every check passed. Logs each failing check; never raises."""
    rows = report.collect()  # five rows
    for r in rows:
        if not r["passed"]:
            log.warning("quality check %s failed with %d violations", r["check"], r["violations"])
    verdict = all(r["passed"] for r in rows)
    log.info("data quality %s", "passed" if verdict else "failed")
    return verdict


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per operational table as stored, and a 'total' row."""
    stacked = None
    for name in OPERATIONAL_TABLES:
        part = tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    total = stacked.agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
        F.lit("total").alias("table_name"), "row_count"
    )
    return stacked.unionByName(total)


TABLE_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in OPERATIONAL_TABLES]
    + ["SELECT 'total', (" + " + ".join(f"(SELECT count(*) FROM {t})" for t in OPERATIONAL_TABLES) + ")::BIGINT"]
)


def deliveries_per_trip_stats(deliveries: DataFrame) -> DataFrame:
    """Mean, minimum and maximum deliveries per trip over trips that have deliveries."""
    per_trip = (
        deliveries.select("trip_id", "delivery_id").distinct().groupBy("trip_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_trip.agg(
        F.avg("n").cast("double").alias("avg_deliveries"),
        F.min("n").cast("bigint").alias("min_deliveries"),
        F.max("n").cast("bigint").alias("max_deliveries"),
    )


DELIVERIES_PER_TRIP_STATS_SQL = """
WITH g AS (SELECT trip_id, count(DISTINCT delivery_id) AS n FROM deliveries GROUP BY trip_id)
SELECT avg(n)::DOUBLE AS avg_deliveries, min(n)::BIGINT AS min_deliveries, max(n)::BIGINT AS max_deliveries FROM g
"""


def vehicle_activity(vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    """Trip count and first and last departure per vehicle; idle vehicles kept with 0."""
    per = trips.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.min("departure_datetime").alias("first_trip"),
        F.max("departure_datetime").alias("last_trip"),
    )
    return (
        vehicles.select("vehicle_id", "vehicle_type")
        .join(per, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "vehicle_type",
            F.coalesce(F.col("trip_count"), F.lit(0)).cast("bigint").alias("trip_count"),
            "first_trip",
            "last_trip",
        )
    )


VEHICLE_ACTIVITY_SQL = """
SELECT v.vehicle_id, v.vehicle_type, count(t.trip_id)::BIGINT AS trip_count,
       min(t.departure_datetime) AS first_trip, max(t.departure_datetime) AS last_trip
FROM vehicles v LEFT JOIN trips t ON v.vehicle_id = t.vehicle_id
GROUP BY v.vehicle_id, v.vehicle_type
"""


def summary_report(tables: dict[str, DataFrame], quality_passed: bool, generated_at: dt.datetime) -> DataFrame:
    """One row: counts per table as a map, their total, delivery-per-trip stats, verdict, run time."""
    counts = table_counts(tables).filter(F.col("table_name") != "total")
    as_map = counts.agg(
        F.map_from_entries(F.collect_list(F.struct("table_name", "row_count"))).alias("table_counts"),
        F.sum("row_count").cast("bigint").alias("total_rows"),
    )
    stats = deliveries_per_trip_stats(tables["deliveries"]).select(
        F.col("avg_deliveries").alias("avg_deliveries_per_trip"),
        F.col("min_deliveries").alias("min_deliveries_per_trip"),
        F.col("max_deliveries").alias("max_deliveries_per_trip"),
    )
    return as_map.crossJoin(stats).select(
        "table_counts",
        "total_rows",
        "avg_deliveries_per_trip",
        "min_deliveries_per_trip",
        "max_deliveries_per_trip",
        F.lit(quality_passed).alias("quality_passed"),
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
    )


def write_summary(summary: DataFrame, path: str) -> None:
    """Write the one-row summary as a single JSON document at ``path``."""
    summary.coalesce(1).write.mode("overwrite").json(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    schema = (
        "table_counts map<string,bigint>, total_rows bigint, avg_deliveries_per_trip double, "
        "min_deliveries_per_trip bigint, max_deliveries_per_trip bigint, quality_passed boolean, "
        "generated_at timestamp"
    )
    return spark.read.schema(schema).json(path)

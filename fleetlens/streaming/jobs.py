"""Structured Streaming jobs over the GPS pings and the delivery status updates.

Sources are file streams read with declared schemas. Sinks are Parquet tables
written from ``foreachBatch``; each micro-batch replaces only what it wrote
itself, so replaying it after a failure adds nothing. With the checkpoint this
gives exactly-once output.

Late data: pings arrive up to hours late, and every ping must count. Instead
of a watermark (which would drop late rows) or unbounded in-memory state, the
state lives in the sink tables themselves:

* pings and alerts are stored by event date. A micro-batch is compared only
  with the stored rows of the dates it holds;
* the current state of vehicles and deliveries has one row per key, in hash
  parts. A micro-batch rewrites only the parts of the keys it holds;
* estimates per window have one row per window and vehicle, in parts of one
  hour. A late ping reopens only the hour of its own window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.state_table import StateTable, hash_part, path_exists
from fleetlens.plans import telemetry
from fleetlens.sources.schemas import schema
from fleetlens.sources.tables import table_path


def stream_path(base: str, name: str) -> str:
    """Path pattern of a table for a file stream: matches a folder of files or a single file.

    The last character is written as a one-letter glob class, which the file
    stream source expands, so a table stored as one file can be streamed too.
    """
    p = table_path(base, name)
    return f"{p[:-1]}[{p[-1]}]"


def read_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(base, name))


def _write_batch(df: DataFrame, path: str, batch_id: int, *by: str) -> None:
    """Write the rows of a micro-batch, partitioned by ``by`` and the batch; a replay replaces them."""
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*by, "batch_id").parquet(path)


def _not_stored(spark: SparkSession, rows: DataFrame, path: str, batch_id: int, ddl: str) -> DataFrame:
    """The rows that no earlier micro-batch stored, matched on event date and id; reads only the dates of ``rows``."""
    if not path_exists(spark, path):
        return rows
    dates = [r["event_date"] for r in rows.select("event_date").distinct().collect()]
    before = spark.read.schema(f"{ddl}, batch_id bigint").parquet(path).filter(
        F.col("event_date").isin(dates) & (F.col("batch_id") < batch_id)
    )
    return rows.join(before.select("event_date", "event_id"), ["event_date", "event_id"], "left_anti")


def run_stream(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True,
    processing_time: str | None = None,
):
    """Start ``handler`` on each micro-batch with a checkpoint; wait when ``available_now``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- GPS ingest

PING_DDL = (
    "event_id bigint, ts timestamp, vehicle_id bigint, driver_id bigint, route_id bigint, "
    "current_location struct<lat:double,lon:double>, destination struct<lat:double,lon:double>, "
    "current_speed_kmh double, event_date date"
)


def _new_pings(spark: SparkSession, batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The batch's pings, once each, that no earlier micro-batch stored (matched on date and id)."""
    rows = telemetry.unique_pings(batch).withColumn("event_date", F.to_date("ts"))
    return _not_stored(spark, rows, path, batch_id, PING_DDL)


def gps_ingest(spark: SparkSession, base: str, sink: str, checkpoint: str, available_now: bool = True):
    """Ingest pings into ``sink``: one row per event_id, late pings kept, repeats dropped."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_new_pings(spark, batch, sink, batch_id), sink, batch_id, "event_date")

    return run_stream(read_stream(spark, base, "vehicle_pings"), handle, checkpoint, available_now)


def read_pings(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(f"{PING_DDL}, batch_id bigint").parquet(sink).drop("event_date", "batch_id")


# ---------------------------------------------------------------- deviation alerts

ALERT_DDL = (
    "alert_id string, event_id bigint, vehicle_id bigint, driver_id bigint, route_id bigint, deviation_km double, "
    "current_location struct<lat:double,lon:double>, timestamp timestamp, alert_type string, event_date date"
)


def deviation_alerts(spark: SparkSession, base: str, history: str, topic: str, checkpoint: str,
                     available_now: bool = True):
    """Evaluate each ping against its route; store and publish one alert per deviated ping.

    The waypoints are read once per micro-batch (a static table joined to the
    stream's rows). An alert already in the history from an earlier
    micro-batch is not stored or published again.
    """
    waypoints = spark.read.schema(schema("route_waypoints")).parquet(table_path(base, "route_waypoints"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        pings = telemetry.unique_pings(batch)
        alerts = telemetry.deviation_alerts(telemetry.detect_route_deviation(pings, waypoints)).withColumn(
            "event_date", F.to_date("timestamp")
        )
        alerts = _not_stored(spark, alerts, history, batch_id, ALERT_DDL).checkpoint()
        _write_batch(alerts, history, batch_id, "event_date")
        _write_batch(telemetry.alert_messages(alerts), topic, batch_id)

    return run_stream(read_stream(spark, base, "vehicle_pings"), handle, checkpoint, available_now)


def read_alerts(spark: SparkSession, history: str) -> DataFrame:
    return spark.read.schema(f"{ALERT_DDL}, batch_id bigint").parquet(history).drop("event_date", "batch_id")


# ---------------------------------------------------------------- latest-per-key state


ETA_WINDOW_DDL = (
    "window_start timestamp, window_end timestamp, vehicle_id bigint, event_id bigint, eta timestamp, "
    "estimated_minutes int, distance_km double, ts timestamp"
)


def eta_windows(path: str) -> StateTable:
    """Last estimate per five-minute window and vehicle, in parts of one hour."""
    hour = lambda: F.date_format(F.to_utc_timestamp("window_start", F.current_timezone()), "yyyyMMddHH")
    return StateTable(path, ETA_WINDOW_DDL, ("window_start", "window_end", "vehicle_id"), ("ts", "event_id"), hour)


def eta_refresh(spark: SparkSession, base: str, windows: str, checkpoint: str, available_now: bool = True):
    """Per five-minute window and vehicle, keep the latest evaluated ping's estimate."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        eta_windows(windows).update(telemetry.eta_by_window(batch), batch_id)

    return run_stream(read_stream(spark, base, "vehicle_pings"), handle, checkpoint, available_now)


def read_eta_windows(spark: SparkSession, windows: str) -> DataFrame:
    return eta_windows(windows).read(spark).drop("ts")


STATUS_DDL = (
    "delivery_id bigint, update_id bigint, tracking_number string, status string, "
    "delivered_datetime timestamp_ntz, updated_at timestamp"
)


def delivery_states(path: str) -> StateTable:
    """Current status per delivery."""
    return StateTable(path, STATUS_DDL, ("delivery_id",), ("updated_at", "update_id"), hash_part("delivery_id", 64))


def delivery_status_stream(spark: SparkSession, base: str, state: str, checkpoint: str, available_now: bool = True):
    """Keep a table with the current status of every delivery from the stream of status updates."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        delivery_states(state).update(telemetry.delivery_latest_status(batch), batch_id)

    return run_stream(read_stream(spark, base, "delivery_updates"), handle, checkpoint, available_now)


def read_delivery_status(spark: SparkSession, state: str) -> DataFrame:
    return delivery_states(state).read(spark)


VEHICLE_STATE_DDL = (
    "vehicle_id bigint, timestamp timestamp, current_location struct<lat:double,lon:double>, "
    "destination struct<lat:double,lon:double>, distance_remaining_km double, eta timestamp, "
    "current_speed_kmh double, event_id bigint"
)


def vehicle_states(path: str) -> StateTable:
    """Latest tracked state per vehicle."""
    return StateTable(path, VEHICLE_STATE_DDL, ("vehicle_id",), ("timestamp", "event_id"), hash_part("vehicle_id", 16))


def vehicle_state_stream(spark: SparkSession, base: str, state: str, checkpoint: str, available_now: bool = True):
    """Keep a table with the latest tracked state of every vehicle from the stream of pings."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        vehicle_states(state).update(telemetry.vehicle_latest_state(batch), batch_id)

    return run_stream(read_stream(spark, base, "vehicle_pings"), handle, checkpoint, available_now)


def read_vehicle_state(spark: SparkSession, state: str) -> DataFrame:
    return vehicle_states(state).read(spark).drop("event_id")

"""Telemetry: delivery verification, arrival estimates, latest vehicle state and route deviation.

Each handler is a DataFrame-to-DataFrame transform over events, so the same
code answers a batch of stored events or each micro-batch of a stream. Every
event gets a ``status_code``: 400 for a bad request, 404 for an unknown key,
500 for an event that cannot be evaluated, 200 otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.expressions import is_missing_id, planar_km, round_half_even
from fleetlens.operators.state_table import latest_by
from fleetlens.operators.waypoint_grid import with_near_points

# Speed assumed when a ping reports none, km/h.
DEFAULT_SPEED_KMH = 60.0
# Distance from the nearest waypoint beyond which a vehicle has left its route, km.
DEVIATION_THRESHOLD_KM = 5.0
ALERT_TYPE = "ROUTE_DEVIATION"
# Longest travel time that gets an estimate: 1,000 years.
MAX_HOURS = 8_766_000.0


def _point_incomplete(p: Column) -> Column:
    return p["lat"].isNull() | p["lon"].isNull()


def _plus_hours_to_second(ts: Column, hours: Column) -> Column:
    """``ts + hours``, to the microsecond (ties to even), then truncated down to a whole second."""
    micros = F.unix_micros(ts) + F.rint(hours * F.lit(3_600_000_000.0)).cast("bigint")
    return F.timestamp_seconds(F.floor(micros / F.lit(1_000_000)))


# ---------------------------------------------------------------- status store and verification


def delivery_latest_status(updates: DataFrame) -> DataFrame:
    """Current status per delivery: its latest update by ``ts``, then ``update_id``."""
    latest = latest_by(
        updates.filter(F.col("delivery_id").isNotNull()),
        ["delivery_id"],
        ["ts", "update_id"],
        ["update_id", "tracking_number", "status", "delivered_datetime", "ts"],
    )
    return latest.withColumnRenamed("ts", "updated_at")


def merge_delivery_status(deliveries: DataFrame, store: DataFrame) -> DataFrame:
    """Each delivery once, with status and delivery time from the status store where that knows it."""
    s = store.select(
        "delivery_id", F.struct("status", "delivered_datetime", "updated_at").alias("__last")
    )
    known, last = F.col("__last").isNotNull(), F.col("__last")
    merged = deliveries.dropDuplicates(["delivery_id"]).join(s, "delivery_id", "left").withColumns({
        "delivery_status": F.when(known, last["status"]).otherwise(F.col("delivery_status")),
        "delivered_datetime": F.when(known, last["delivered_datetime"]).otherwise(F.col("delivered_datetime")),
    })
    return merged.select(*deliveries.columns, last["updated_at"].alias("updated_at"))


def verify_deliveries(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Answer verification requests: 400 without a delivery id, 404 if unknown, else 200 with the status."""
    s = store.select(
        F.col("delivery_id").alias("__sid"), F.col("tracking_number").alias("__tn"), F.col("status").alias("__st"),
        F.col("delivered_datetime").alias("__dd"),
    )
    joined = requests.select("request_id", "delivery_id").join(
        s, (F.col("delivery_id") == F.col("__sid")) & ~is_missing_id("delivery_id"), "left"
    )
    code = F.when(is_missing_id("delivery_id"), 400).when(F.col("__sid").isNull(), 404).otherwise(200)
    ok = code == 200
    return joined.select(
        "request_id",
        "delivery_id",
        code.cast("int").alias("status_code"),
        F.when(ok, F.col("__tn")).alias("tracking_number"),
        F.when(ok, F.col("__st")).alias("status"),
        F.when(ok, F.col("__dd")).alias("delivered_datetime"),
        F.when(ok, F.coalesce(F.col("__st") == "delivered", F.lit(False))).alias("is_completed"),
    )


# ---------------------------------------------------------------- arrival estimates


def estimate_eta(pings: DataFrame) -> DataFrame:
    """Per ping: distance to destination and the arrival estimate at the reported (or default) speed.

    Keeps the ping's ``ts``, locations and the raw distance for downstream
    state (``_km``, ``_ts``, ``_loc``, ``_dest``).
    """
    loc, dest = F.col("current_location"), F.col("destination")
    code = (
        F.when(is_missing_id("vehicle_id") | loc.isNull() | dest.isNull(), 400)
        .when(_point_incomplete(loc) | _point_incomplete(dest), 500)
        .otherwise(200)
    )
    ok = code == 200
    km = planar_km(loc, dest)
    speed = F.coalesce(F.col("current_speed_kmh"), F.lit(DEFAULT_SPEED_KMH))
    moving = ok & (speed > 0)
    # Near standstill the arrival lies beyond any calendar; such a ping gets no estimate.
    hours = km / F.when(speed > 0, speed)
    moving = moving & (hours < MAX_HOURS)
    return pings.select(
        "event_id",
        "vehicle_id",
        code.cast("int").alias("status_code"),
        F.when(ok, round_half_even(km, 2)).alias("distance_km"),
        F.when(ok, speed).alias("speed_kmh"),
        F.when(moving, _plus_hours_to_second(F.col("ts"), hours)).alias("eta"),
        F.when(moving, F.rint(hours * 60.0).cast("int")).alias("estimated_minutes"),
        F.col("ts").alias("_ts"),
        F.col("current_location").alias("_loc"),
        F.col("destination").alias("_dest"),
    )


ETA_COLUMNS = ["event_id", "vehicle_id", "status_code", "distance_km", "speed_kmh", "eta", "estimated_minutes"]


def unique_pings(pings: DataFrame) -> DataFrame:
    """One row per event_id (repeats of a ping are exact copies)."""
    return pings.dropDuplicates(["event_id"])


def vehicle_latest_state(pings: DataFrame) -> DataFrame:
    """Latest evaluated ping per vehicle by ``ts``, then ``event_id``: position, destination, distance, ETA, speed, id."""
    ok = estimate_eta(pings).filter(F.col("status_code") == 200)
    latest = latest_by(
        ok.withColumnRenamed("_ts", "ts"),
        ["vehicle_id"],
        ["ts", "event_id"],
        ["ts", "_loc", "_dest", "distance_km", "eta", "speed_kmh", "event_id"],
    )
    return latest.select(
        "vehicle_id",
        F.col("ts").alias("timestamp"),
        F.col("_loc").alias("current_location"),
        F.col("_dest").alias("destination"),
        F.col("distance_km").alias("distance_remaining_km"),
        "eta",
        F.col("speed_kmh").alias("current_speed_kmh"),
        "event_id",
    )


WINDOW = "5 minutes"


def eta_by_window(pings: DataFrame) -> DataFrame:
    """Per five-minute window (aligned to 00:00 UTC) and vehicle, the latest evaluated ping's estimate."""
    ok = estimate_eta(pings).filter(F.col("status_code") == 200)
    w = ok.withColumn("__w", F.window("_ts", WINDOW)).select(
        F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), "*"
    ).withColumnRenamed("_ts", "ts")
    return latest_by(
        w, ["window_start", "window_end", "vehicle_id"], ["ts", "event_id"],
        ["ts", "event_id", "eta", "estimated_minutes", "distance_km"],
    )


# ---------------------------------------------------------------- route deviation


def detect_route_deviation(pings: DataFrame, waypoints: DataFrame) -> DataFrame:
    """Per ping: distance to the nearest waypoint of its route and whether it left the route.

    Waypoints are per route, so the side joined to the pings is bounded by
    the route network, not by the ping volume. A ping is compared only with
    the waypoints of its cell in the route's grid.
    """
    loc = F.col("current_location")
    joined = with_near_points(pings, waypoints, "current_location")
    code = (
        F.when(is_missing_id("vehicle_id") | is_missing_id("route_id") | loc.isNull(), 400)
        .when(F.col("n_points").isNull(), 404)
        .when(_point_incomplete(loc), 500)
        .otherwise(200)
    )
    ok = code == 200
    d = F.array_min(F.transform("near", lambda p: planar_km(loc, p)))
    deviated = F.when(F.col("n_points") == 0, F.lit(True)).otherwise(d > F.lit(DEVIATION_THRESHOLD_KM))
    return joined.select(
        "event_id",
        "vehicle_id",
        "driver_id",
        "route_id",
        code.cast("int").alias("status_code"),
        F.when(ok, deviated).alias("is_deviated"),
        F.when(ok, round_half_even(d, 2)).alias("deviation_km"),
        F.when(ok, deviated).alias("alert_sent"),
        F.when(ok, F.lit(DEVIATION_THRESHOLD_KM)).alias("threshold_km"),
        F.col("ts").alias("_ts"),
        F.col("current_location").alias("_loc"),
    )


DEVIATION_COLUMNS = [
    "event_id", "vehicle_id", "driver_id", "route_id", "status_code", "is_deviated", "deviation_km", "alert_sent",
    "threshold_km",
]


def route_deviation_by_route(deviations: DataFrame, routes: DataFrame) -> DataFrame:
    """Deviated pings per route and UTC day, most first, to find the routes that drivers leave most.

    Takes evaluated pings from :func:`detect_route_deviation`. Distinct vehicles are counted after a
    map-side aggregate, so a route with most of the pings does not reach one task as raw rows.
    """
    off = F.col("is_deviated")
    per_day = deviations.filter(F.col("status_code") == 200).groupBy(
        "route_id", F.to_date(F.to_utc_timestamp("_ts", F.current_timezone())).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_if(off).alias("deviated_pings"),
        F.countDistinct(F.when(off, F.col("vehicle_id"))).alias("vehicles"),
        F.max(F.when(off, F.col("deviation_km"))).alias("max_deviation_km"),
    )
    codes = routes.groupBy("route_id").agg(F.min("route_code").alias("route_code"))
    return per_day.join(codes, "route_id", "left").select(
        "route_id", "day", "route_code", "pings", "deviated_pings",
        (F.col("deviated_pings") / F.col("pings")).alias("deviated_share"), "vehicles", "max_deviation_km",
    ).orderBy(F.desc("deviated_pings"), "route_id", "day")


def deviation_incidents(deviations: DataFrame) -> DataFrame:
    """Unbroken runs of deviated pings per vehicle, one incident each, from :func:`detect_route_deviation`.

    Runs are found per vehicle and day, so a vehicle with most of the pings is spread over tasks. Only a
    day's first and last run can continue on another day; these are joined up per vehicle.
    """
    slices = Window.partitionBy("vehicle_id", "day").orderBy("ts", "event_id")
    pings = deviations.filter(F.col("status_code") == 200).select(
        "vehicle_id", "event_id", F.col("_ts").alias("ts"), F.to_date("_ts").alias("day"), "route_id", "driver_id",
        "deviation_km", F.coalesce("is_deviated", F.lit(False)).alias("off"),
    )
    turn = F.coalesce(F.col("off") != F.lag("off").over(slices), F.lit(True)).cast("int")
    runs = (
        pings.withColumn("turn", turn)
        .withColumn("run", F.sum("turn").over(slices))
        .groupBy("vehicle_id", "day", "run", "off")
        .agg(
            F.min(F.struct("ts", "event_id", "route_id", "driver_id")).alias("first"),
            F.max(F.struct("ts", "event_id")).alias("last"),
            F.count(F.lit(1)).alias("pings"),
            F.max("deviation_km").alias("max_deviation_km"),
        )
        .withColumn("edge", (F.col("run") == 1) | (F.col("run") == F.max("run").over(Window.partitionBy("vehicle_id", "day"))))
    )
    by_time = Window.partitionBy("vehicle_id").orderBy("first")
    continues = F.lag("off").over(by_time) & (F.lag("day").over(by_time) != F.col("day"))
    edges = (
        runs.filter("edge")
        .withColumn("starts", (~F.coalesce(continues, F.lit(False))).cast("int"))
        .withColumn("is_open", F.lead("day").over(by_time).isNull())
        .withColumn("incident", F.sum("starts").over(by_time))
        .filter("off")
        .groupBy("vehicle_id", "incident")
        .agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("pings").alias("pings"),
            F.max("max_deviation_km").alias("max_deviation_km"), F.max("is_open").alias("is_open"),
        )
        .drop("incident")
    )
    inner = runs.filter("off AND NOT edge").select(*edges.columns[:-1], F.lit(False).alias("is_open"))
    return edges.unionByName(inner).select(
        "vehicle_id", F.col("first.event_id").alias("first_event_id"), F.col("last.event_id").alias("last_event_id"),
        F.col("first.ts").alias("started_at"), F.col("last.ts").alias("ended_at"), "first.route_id", "first.driver_id",
        "pings", "max_deviation_km", "is_open",
    )


# Delivery statuses after which nothing is left to do.
CLOSED_STATUSES = ["delivered", "failed", "returned"]


def active_trip_board(trips: DataFrame, routes: DataFrame, deliveries: DataFrame, vehicle_state: DataFrame,
                      delivery_state: DataFrame) -> DataFrame:
    """Every open trip with its vehicle's last known state and the deliveries still to make."""
    open_trips = trips.filter(F.col("status") == "in_progress")
    mine = deliveries.select("delivery_id", "trip_id", "delivery_status").join(open_trips.select("trip_id"), "trip_id").distinct()
    known = delivery_state.select("delivery_id", "status", F.lit(True).alias("known"))
    status = F.when(F.col("known"), F.col("status")).otherwise(F.col("delivery_status"))
    counts = mine.join(known, "delivery_id", "left").groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_if(F.coalesce(~status.isin(CLOSED_STATUSES), F.lit(True))).alias("open_deliveries"),
    )
    seen = vehicle_state.select(
        "vehicle_id", F.col("timestamp").alias("last_seen"), "current_location", "distance_remaining_km", "eta"
    )
    return (
        open_trips.join(routes.select("route_id", "route_code"), "route_id", "left")
        .join(seen, "vehicle_id", "left")
        .join(counts, "trip_id", "left")
        .fillna(0, ["total_deliveries", "open_deliveries"])
        .select("trip_id", "vehicle_id", "driver_id", "route_code", "departure_datetime", "last_seen",
                "current_location", "distance_remaining_km", "eta", "total_deliveries", "open_deliveries")
    )


def alert_id(event_id: Column) -> Column:
    """Alert id derived from the event id alone, the same on every run."""
    return F.concat(F.lit("ALERT-"), event_id.cast("string"))


def deviation_alerts(deviations: DataFrame) -> DataFrame:
    """One ROUTE_DEVIATION alert per evaluated, deviated ping."""
    return deviations.filter((F.col("status_code") == 200) & F.col("is_deviated")).select(
        alert_id(F.col("event_id")).alias("alert_id"),
        "event_id",
        "vehicle_id",
        "driver_id",
        "route_id",
        "deviation_km",
        F.col("_loc").alias("current_location"),
        F.col("_ts").alias("timestamp"),
        F.lit(ALERT_TYPE).alias("alert_type"),
    )


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alerts as published JSON messages (NULL fields kept)."""
    return alerts.select(
        "alert_id",
        F.to_json(
            F.struct("vehicle_id", "driver_id", "route_id", "deviation_km", "current_location", "timestamp",
                     "alert_type"),
            {"ignoreNullFields": "false"},
        ).alias("message"),
    )


# Reference SQL for DuckDB over the same tables.
VERIFY_DELIVERIES_SQL = """
WITH u AS (SELECT DISTINCT * FROM delivery_updates WHERE delivery_id IS NOT NULL),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY ts DESC, update_id DESC) AS rn
                     FROM u) WHERE rn = 1),
j AS (SELECT r.request_id, r.delivery_id, s.delivery_id AS sid, s.tracking_number, s.status, s.delivered_datetime
      FROM verify_requests r LEFT JOIN s ON r.delivery_id = s.delivery_id AND r.delivery_id <> 0)
SELECT request_id, delivery_id,
       (CASE WHEN delivery_id IS NULL OR delivery_id = 0 THEN 400 WHEN sid IS NULL THEN 404 ELSE 200 END)::INT
         AS status_code,
       CASE WHEN sid IS NOT NULL THEN tracking_number END AS tracking_number,
       CASE WHEN sid IS NOT NULL THEN status END AS status,
       CASE WHEN sid IS NOT NULL THEN delivered_datetime END AS delivered_datetime,
       CASE WHEN sid IS NOT NULL THEN COALESCE(status = 'delivered', false) END AS is_completed
FROM j
"""

DELIVERY_STATUS_MERGE_SQL = """
WITH s AS (SELECT * FROM delivery_updates WHERE delivery_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY ts DESC, update_id DESC) = 1),
d AS (SELECT DISTINCT * FROM deliveries)
SELECT d.delivery_id, trip_id, d.tracking_number, customer_name, delivery_address, package_weight_kg, scheduled_datetime,
       CASE WHEN s.delivery_id IS NULL THEN d.delivered_datetime ELSE s.delivered_datetime END AS delivered_datetime,
       CASE WHEN s.delivery_id IS NULL THEN delivery_status ELSE s.status END AS delivery_status,
       recipient_signature, s.ts AT TIME ZONE 'UTC' AS updated_at
FROM d LEFT JOIN s ON d.delivery_id = s.delivery_id
"""

DETECT_ROUTE_DEVIATION_SQL = """
WITH p AS (SELECT DISTINCT * FROM vehicle_pings),
w AS (SELECT route_id, flatten(list(waypoints)) AS points FROM route_waypoints GROUP BY route_id),
j AS (SELECT p.*, w.route_id AS rid, w.points,
             list_min(list_transform(w.points, lambda x: 111.0 * sqrt((p.current_location.lat - x.lat) ** 2
                                                               + (p.current_location.lon - x.lon) ** 2))) AS d
      FROM p LEFT JOIN w ON p.route_id = w.route_id),
c AS (SELECT *, CASE WHEN vehicle_id IS NULL OR vehicle_id = 0 OR route_id IS NULL OR route_id = 0
                          OR current_location IS NULL THEN 400
                     WHEN rid IS NULL THEN 404
                     WHEN current_location.lat IS NULL OR current_location.lon IS NULL THEN 500
                     ELSE 200 END AS code FROM j)
SELECT event_id, vehicle_id, driver_id, route_id, code::INT AS status_code,
       CASE WHEN code = 200 THEN (len(points) = 0 OR d > 5.0) END AS is_deviated,
       CASE WHEN code = 200 THEN round_even(d * 100, 0) / 100 END AS deviation_km,
       CASE WHEN code = 200 THEN (len(points) = 0 OR d > 5.0) END AS alert_sent,
       CASE WHEN code = 200 THEN 5.0::DOUBLE END AS threshold_km
FROM c
"""

"""Telemetry worked cases, stream-versus-batch agreement, warehouse laws and archive round trips."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.functions.text import name_key_py
from fleetlens.operators.scd import assign_keys
from fleetlens.plans import telemetry, warehouse
from fleetlens.session import run_folder
from fleetlens.sources import storage
from fleetlens.sources.schemas import DDL
from fleetlens.sources.tables import Tables

PING_DDL = DDL["vehicle_pings"]
T0 = dt.datetime(2025, 12, 1, 12, 0, tzinfo=dt.timezone.utc)


def _pings(spark, rows):
    return spark.createDataFrame(rows, PING_DDL)


def test_eta_worked_cases(spark):
    p0, p34 = {"lat": 0.0, "lon": 0.0}, {"lat": 3.0, "lon": 4.0}
    pings = _pings(spark, [
        (1, T0, 7, 1, 1, p0, p34, None),
        (2, T0, 7, 1, 1, p0, p34, 111.0),
        (3, T0, 7, 1, 1, p0, p34, 0.0),
        (4, T0, 0, 1, 1, p0, p34, 50.0),
        (5, T0, 7, 1, 1, {"lat": None, "lon": 1.0}, p34, 50.0),
    ])
    got = {
        r.event_id: r
        for r in telemetry.estimate_eta(pings).withColumn("eta_s", F.unix_seconds("eta")).collect()
    }
    assert (got[1].status_code, got[1].distance_km, got[1].estimated_minutes) == (200, 555.0, 555)
    assert got[1].eta_s == int(T0.timestamp()) + 555 * 60
    assert got[2].estimated_minutes == 300
    assert (got[3].eta, got[3].estimated_minutes, got[3].distance_km) == (None, None, 555.0)
    assert got[4].status_code == 400 and got[4].distance_km is None
    assert got[5].status_code == 500


def test_deviation_worked_cases(spark):
    waypoints = spark.createDataFrame(
        [(1, [{"lat": 4.0, "lon": -74.0}]), (2, [])], DDL["route_waypoints"]
    )
    pings = _pings(spark, [
        (1, T0, 7, 1, 1, {"lat": 4.04, "lon": -74.0}, None, None),
        (2, T0, 7, 1, 1, {"lat": 4.05, "lon": -74.0}, None, None),
        (3, T0, 7, 1, 2, {"lat": 4.05, "lon": -74.0}, None, None),
        (4, T0, 7, 1, 9, {"lat": 4.05, "lon": -74.0}, None, None),
        (5, T0, 7, 1, 0, {"lat": 4.05, "lon": -74.0}, None, None),
    ])
    got = {r.event_id: r for r in telemetry.detect_route_deviation(pings, waypoints).collect()}
    assert (got[1].deviation_km, got[1].is_deviated) == (4.44, False)
    assert (got[2].deviation_km, got[2].is_deviated, got[2].alert_sent) == (5.55, True, True)
    assert (got[3].status_code, got[3].is_deviated, got[3].deviation_km) == (200, True, None)
    assert got[4].status_code == 404
    assert got[5].status_code == 400


def test_verify_worked_cases(spark):
    updates = spark.createDataFrame(
        [(1, T0, 10, "TN1", "pending", None), (2, T0, 11, "TN2", "in_transit", None),
         (3, T0 + dt.timedelta(hours=1), 11, "TN2", "delivered", dt.datetime(2025, 12, 1, 13)),
         # a late update with an earlier timestamp must not win
         (4, T0 - dt.timedelta(hours=1), 11, "TN2", "pending", None)],
        DDL["delivery_updates"],
    )
    requests = spark.createDataFrame(
        [(1, T0, None, None), (2, T0, 0, None), (3, T0, 99, None), (4, T0, 10, None), (5, T0, 11, None)],
        DDL["verify_requests"],
    )
    store = telemetry.delivery_latest_status(updates)
    got = {r.request_id: (r.status_code, r.is_completed) for r in telemetry.verify_deliveries(requests, store).collect()}
    assert got == {1: (400, None), 2: (400, None), 3: (404, None), 4: (200, False), 5: (200, True)}


def test_telemetry_matches_sql(spark, sf001, duck):
    from conftest import normalise

    for name in ["verify_deliveries", "detect_route_deviation", "delivery_status_merge"]:
        got = normalise(getattr(jobs, name)(spark, sf001).collect())
        want = normalise(duck.sql(getattr(telemetry, name.upper() + "_SQL")).fetchall())
        assert sorted(got, key=repr) == sorted(want, key=repr), name


def test_dimensions_match_sql(spark, sf001, duck):
    from conftest import normalise

    for name in ["dim_route", "dim_vehicle", "dim_driver"]:
        got = normalise(getattr(jobs, name)(spark, sf001).collect())
        want = normalise(duck.sql(getattr(warehouse, name.upper() + "_SQL")).fetchall())
        assert sorted(got, key=repr) == sorted(want, key=repr), name


def test_streams_equal_batch(spark, sf001):
    t = Tables(spark, sf001)
    batch_alerts = telemetry.deviation_alerts(
        telemetry.detect_route_deviation(telemetry.unique_pings(t.vehicle_pings), t.route_waypoints)
    )
    stream_alerts = jobs.deviation_alerts(spark, sf001)
    assert stream_alerts.count() == batch_alerts.count() == stream_alerts.select("event_id").distinct().count()
    assert stream_alerts.exceptAll(batch_alerts).count() == 0
    pings = jobs.gps_ingest(spark, sf001)
    assert pings.count() == t.vehicle_pings.distinct().count()
    status = jobs.delivery_latest_status(spark, sf001)
    assert status.exceptAll(telemetry.delivery_latest_status(t.delivery_updates)).count() == 0
    windows = jobs.eta_refresh(spark, sf001)
    assert windows.exceptAll(telemetry.eta_by_window(t.vehicle_pings).select(*windows.columns)).count() == 0


def test_alert_stream_resumes_without_repeats(spark, sf001):
    from fleetlens.streaming import jobs as streams

    folder = run_folder(spark, "test-alerts")
    for _ in range(2):
        streams.deviation_alerts(spark, sf001, f"{folder}/h", f"{folder}/t", f"{folder}/c")
    alerts = streams.read_alerts(spark, f"{folder}/h")
    assert alerts.count() == alerts.select("event_id").distinct().count()


def test_surrogate_keys_are_stable(spark):
    members = spark.createDataFrame([(5,), (3,), (9,)], "vehicle_id bigint")
    first = assign_keys(None, members, "vehicle_id", "vehicle_key")
    assert sorted(map(tuple, first.collect())) == [(3, 1), (5, 2), (9, 3)]
    more = members.unionByName(spark.createDataFrame([(1,), (7,)], "vehicle_id bigint"))
    second = assign_keys(first, more, "vehicle_id", "vehicle_key")
    assert sorted(map(tuple, second.collect())) == [(1, 4), (3, 1), (5, 2), (7, 5), (9, 3)]
    assert sorted(map(tuple, assign_keys(second, more, "vehicle_id", "vehicle_key").collect())) == sorted(
        map(tuple, second.collect()))


def test_scd2_laws(spark, sf001):
    t = Tables(spark, sf001)
    versions = warehouse.merge_driver_changes(warehouse.driver_base_versions(t.drivers), t.driver_changes)
    versions = versions.checkpoint()
    per = versions.groupBy("driver_id").agg(F.count_if("is_current").alias("c"))
    assert per.filter(F.col("c") != 1).count() == 0
    assert versions.select("driver_key").distinct().count() == versions.count()
    # Versions chain: each version ends where the next begins.
    from pyspark.sql import Window

    w = Window.partitionBy("driver_id").orderBy("valid_from")
    gaps = versions.withColumn("nxt", F.lead("valid_from").over(w)).filter(
        F.col("nxt").isNotNull() & (F.col("nxt") != F.col("valid_to"))
    )
    assert gaps.count() == 0
    again = warehouse.merge_driver_changes(versions, t.driver_changes)
    assert again.exceptAll(versions).count() == 0 and versions.exceptAll(again).count() == 0


def test_customer_names_fold(spark):
    # Made-up recipients for the test: one customer written four ways.
    spellings = ["Mercado Azul", " MERCADO AZUL ", "Mercado Azul", "Mércado"]
    assert name_key_py(" MERCADO AZUL ") == name_key_py("Mercado Azul")
    assert name_key_py("Mércado") == name_key_py("Mércado")
    deliveries = spark.createDataFrame(
        [(i, None, s, dt.datetime(2024, 1, i + 1)) for i, s in enumerate(spellings)] + [(9, None, None, None)],
        "delivery_id bigint, trip_id bigint, customer_name string, scheduled_datetime timestamp_ntz",
    )
    trips = spark.createDataFrame([], "trip_id bigint, route_id bigint")
    routes = spark.createDataFrame([], "route_id bigint, destination_city string")
    dims = warehouse.dim_customer(deliveries, trips, routes, None).collect()
    by_name = {r.customer_name: r for r in dims}
    assert set(by_name) == {"Mercado Azul", "Mércado"}
    assert by_name["Mercado Azul"].total_deliveries == 3
    assert by_name["Mercado Azul"].customer_type == "Individual"


def test_star_constraints_pass(spark, sf001):
    checks = jobs.star_constraint_check(spark, sf001).collect()
    assert len(checks) == 20
    failing = [(r.table_name, r.check_name, r.column_name, r.violations) for r in checks if not r.passed]
    # Facts of unknown vehicles or routes keep NULL keys, which the foreign-key check does not count.
    assert failing == []


def test_csv_archive_round_trip_odd_text(spark):
    # Made-up delivery rows with awkward text for the test.
    odd = ["", None, 'a "quoted", comma', "line\nbreak", "ünïcödé ✓", "x" * 5000, "back\\slash"]
    rows = [(i, 1, v, v, v or "addr", Decimal("1.25"), dt.datetime(2024, 1, 1, 8, 0, 0, 123456), None, v, None)
            for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, DDL["deliveries"])
    folder = run_folder(spark, "test-archive")
    storage.archive_csv(df, f"{folder}/csv")
    back = storage.read_csv_archive(spark, f"{folder}/csv", "deliveries")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_json_archive_round_trip_pings(spark, sf001):
    pings = Tables(spark, sf001).vehicle_pings
    folder = run_folder(spark, "test-json")
    storage.archive_json(pings, f"{folder}/json")
    back = storage.read_json_archive(spark, f"{folder}/json", "vehicle_pings")
    assert back.exceptAll(pings).count() == 0 and pings.exceptAll(back).count() == 0

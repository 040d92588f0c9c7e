"""Streams over several micro-batches, the state tables they keep, deviation incidents and empty replays."""

from itertools import groupby

from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.plans import etl, telemetry
from fleetlens.session import run_folder
from fleetlens.sources.tables import Tables
from fleetlens.streaming import jobs as streams


def test_state_and_history_survive_more_micro_batches(spark, sf001):
    """Pings and updates arrive in three parts that overlap, so rows come late and repeat."""
    t = Tables(spark, sf001)
    base, out = run_folder(spark, "feed"), run_folder(spark, "live")
    spark.read.parquet(f"{sf001}/route_waypoints.parquet").write.parquet(f"{base}/route_waypoints.parquet")
    for part in (2, 0, 1):
        for name, key in (("vehicle_pings", "event_id"), ("delivery_updates", "update_id")):
            mine = F.pmod(key, F.lit(3)) == part
            again = F.pmod(key, F.lit(10)) == 0
            t.get(name).filter(mine | again).write.mode("append").parquet(f"{base}/{name}.parquet")
        streams.gps_ingest(spark, base, f"{out}/pings", f"{out}/c1")
        streams.deviation_alerts(spark, base, f"{out}/alerts", f"{out}/topic", f"{out}/c2")
        streams.vehicle_state_stream(spark, base, f"{out}/vehicles", f"{out}/c3")
        streams.delivery_status_stream(spark, base, f"{out}/status", f"{out}/c4")
    pings = telemetry.unique_pings(t.vehicle_pings)
    alerts = telemetry.deviation_alerts(telemetry.detect_route_deviation(pings, t.route_waypoints))
    for got, want in (
        (streams.read_pings(spark, f"{out}/pings"), pings),
        (streams.read_alerts(spark, f"{out}/alerts"), alerts),
        (streams.read_vehicle_state(spark, f"{out}/vehicles"), telemetry.vehicle_latest_state(pings).drop("event_id")),
        (streams.read_delivery_status(spark, f"{out}/status"), telemetry.delivery_latest_status(t.delivery_updates)),
    ):
        assert got.count() == want.count() > 0 and got.exceptAll(want.select(*got.columns)).count() == 0


def test_incidents_match_a_plain_walk(spark, sf001):
    t = Tables(spark, sf001)
    found = telemetry.detect_route_deviation(telemetry.unique_pings(t.vehicle_pings), t.route_waypoints)
    rows = found.filter("status_code = 200").orderBy("vehicle_id", "_ts", "event_id").collect()
    want = set()
    for _, mine in groupby(rows, key=lambda r: r["vehicle_id"]):
        runs = [(off, list(run)) for off, run in groupby(mine, key=lambda r: r["is_deviated"])]
        for i, (off, run) in enumerate(runs):
            if off:
                km = [r["deviation_km"] for r in run if r["deviation_km"] is not None]
                want.add((run[0]["event_id"], run[-1]["event_id"], run[0]["route_id"], run[0]["driver_id"], len(run),
                          max(km, default=None), i == len(runs) - 1))
    got = telemetry.deviation_incidents(found).select(
        "first_event_id", "last_event_id", "route_id", "driver_id", "pings", "max_deviation_km", "is_open").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_board_lists_every_open_trip_once(spark, sf001):
    board = jobs.active_trip_board(spark, sf001)
    trips = Tables(spark, sf001).trips.filter("status = 'in_progress'")
    assert board.count() == trips.count() == board.select("trip_id").distinct().count() > 0
    assert board.filter("open_deliveries > total_deliveries").count() == 0 < board.filter("last_seen IS NOT NULL").count()


def test_replay_without_rows_empties_the_batch(spark, sf0001):
    t = Tables(spark, sf0001)
    wh = etl.Warehouse(run_folder(spark, "empty-test"))
    day = etl.day_candidates(t.deliveries, t.trips).agg(F.max("arrival_day")).first()[0]
    none = t.deliveries.filter(F.lit(False))
    assert etl.run_daily_increment(spark, none, t.trips, wh, day, 1).count() == 0
    assert etl.run_daily_increment(spark, t.deliveries, t.trips, wh, day, 2).count() > 0
    assert etl.run_daily_increment(spark, none, t.trips, wh, day, 2).count() == 0
    assert etl.run_etl(spark, none, t.trips, wh, 3).metrics["records_loaded"] == 0
    control = etl.read_control(spark, wh).collect()
    assert {(r["batch_id"], r["total_deliveries"]) for r in control if r["batch_id"] != 1} == {(2, 0), (3, 0)}

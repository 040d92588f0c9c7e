"""Copies equal their sources; earlier states stay readable; KPI figures on made-up rows."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.functions.expressions import decimal_ratio
from fleetlens.plans import etl, history, kpis, warehouse
from fleetlens.session import run_folder
from fleetlens.sources import storage
from fleetlens.sources.schemas import DDL, OPERATIONAL_TABLES
from fleetlens.sources.tables import Tables


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def t(spark, sf0001):
    return Tables(spark, sf0001)


def test_migration_copies_every_row_and_replaces_earlier_copies(spark, t):
    root = run_folder(spark, "migration-test")
    database = "migration_" + root.rsplit("-", 1)[-1]
    sources = {n: t.get(n) for n in OPERATIONAL_TABLES}
    for version in ("1", "2"):
        report = storage.migrate_tables(spark, sources, database, root, version).orderBy("position").collect()
    assert [r["table_name"] for r in report] == ["vehicles", "drivers", "routes", "trips", "deliveries", "vehicle_maintenance"]
    assert all(r["matched"] and r["source_rows"] == r["target_rows"] > 0 for r in report)
    assert all(same_rows(spark.table(f"{database}.{n}"), df) for n, df in sources.items())


def test_appended_days_add_up_to_the_source(spark, t):
    root = run_folder(spark, "append-test")
    first_half = F.to_date("departure_datetime") < F.lit(dt.date(2025, 1, 1))
    early = t.trips.filter(first_half)
    of_early = t.deliveries.join(early.select("trip_id"), "trip_id", "left_semi").select(*t.deliveries.columns)
    rest = t.deliveries.exceptAll(of_early)
    storage.append_by_day(early, of_early, f"{root}/trips", f"{root}/deliveries")
    storage.append_by_day(t.trips.filter(~first_half), rest, f"{root}/trips", f"{root}/deliveries")
    assert same_rows(storage.read_appended(spark, f"{root}/trips", "trips"), t.trips)
    assert same_rows(storage.read_appended(spark, f"{root}/deliveries", "deliveries"), t.deliveries)


def test_staged_documents_keep_every_field_and_bad_lines(spark):
    at = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    rows = spark.createDataFrame(
        [(1, 'a "b"\n', None, at, Decimal("1.50"))], "delivery_id bigint, address string, status string, at timestamp_ntz, kg decimal(10,2)"
    )
    lines = storage.render_json_lines(rows)
    assert json.loads(lines.first()["value"]) == {"delivery_id": 1, "address": 'a "b"\n', "status": None, "at": at.isoformat(), "kg": 1.5}
    staged = storage.stage_raw(lines.union(spark.createDataFrame([("{broken",)], "value string")), at)
    found = staged.select("delivery_id", F.expr("try_variant_get(raw_data, '$.at', 'string')").alias("at"), F.col("raw_data").isNull().alias("bad"), "load_timestamp")
    assert sorted(map(tuple, found.collect()), key=str) == [(1, at.isoformat(), False, at), (None, None, True, at)]


def test_layout_keeps_rows_prunes_months_and_joins_without_a_shuffle(spark, t, sf0001):
    back = jobs.trip_delivery_layout(spark, sf0001, 4)
    assert same_rows(back.select(*t.trips.columns), t.trips)
    march = back.filter("departure_month = '2024-03'").select(F.input_file_name().alias("f"), "departure_datetime").collect()
    assert march and all("2024-03" in r["f"] and r["departure_datetime"].month == 3 for r in march)
    db = back.inputFiles()[0].split("/trips/")[0].rsplit("-", 1)[-1]
    deliveries = spark.table(f"fleet_wh_{db}.deliveries")
    assert same_rows(deliveries, t.deliveries)
    joined = deliveries.join(spark.table(f"fleet_wh_{db}.trips").hint("merge"), "trip_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() == t.deliveries.join(t.trips, "trip_id").count()


def test_archive_that_lost_a_row_is_reported(spark, t):
    storage.require_same_rows(t.trips.repartition(3), t.trips, "trips")
    for wrong in (t.trips.filter(F.col("trip_id") != t.trips.first()["trip_id"]), t.trips.withColumn("status", F.lit("x"))):
        with pytest.raises(ValueError, match="archive of trips"):
            storage.require_same_rows(wrong, t.trips, "trips")


def test_delivered_copy_holds_each_finished_delivery_once(spark, t, sf0001):
    rows = t.deliveries.collect()
    want = {r["delivery_id"]: r for r in rows if r["delivery_status"] == "delivered" and r["delivered_datetime"]}
    found = jobs.delivered_subset(spark, sf0001).collect()
    assert len(found) == len(want) and {r["delivery_id"]: r for r in found} == want


def members_of(fact):
    keys = [(n, r[0]) for n in ("vehicle", "driver", "route") for r in fact.select(f"{n}_key").distinct().collect()]
    return {k for k in keys if k[1] is not None} | {("customer", 1)}


def test_fact_and_members_are_readable_as_of_an_earlier_batch(spark, t):
    wh = etl.Warehouse(run_folder(spark, "history-test"))
    fact = etl.backfill_days(spark, t.deliveries, t.trips, wh)
    batches = sorted(r[0] for r in fact.select("etl_batch_id").distinct().collect())
    then = etl.read_as_of(spark, wh, batches[-5])
    assert then.agg(F.max("etl_batch_id")).first()[0] == batches[-5] and 0 < then.count() < fact.count()
    assert etl.read_as_of(spark, wh, batches[0] - 1).isEmpty()
    members = history.dimensions_as_of_batches(spark, wh.root).collect()
    latest = dt.datetime.strptime(str(batches[-1]), "%Y%m%d")
    recent = [b for b in batches if latest - dt.datetime.strptime(str(b), "%Y%m%d") <= dt.timedelta(days=30)]
    assert sorted({r["etl_batch_id"] for r in members}) == recent and len(recent) < len(batches)
    for batch in (recent[0], recent[-1]):
        own = {(r["dimension"], r["member_id"]) for r in members if r["etl_batch_id"] == batch}
        assert own == members_of(etl.read_as_of(spark, wh, batch))
    first = {(r["dimension"], r["member_id"]): r["first_batch_id"] for r in members}
    vehicle, = fact.filter("vehicle_key IS NOT NULL").groupBy("vehicle_key").agg(F.min("etl_batch_id").alias("b")).orderBy("vehicle_key").take(1)
    assert first["vehicle", vehicle["vehicle_key"]] == vehicle["b"]


def test_daily_loads_keep_their_members_and_old_loads_expire(spark, t):
    wh = etl.Warehouse(run_folder(spark, "daily-members"))
    last = etl.latest_arrival_day(t.trips)
    days = [last - dt.timedelta(days=k) for k in (40, 20, 0, 20)]  # the third day is loaded, then the second again
    loaded = {}
    for day in days:
        batch = int(day.strftime("%Y%m%d"))
        loaded[batch] = etl.run_daily_increment(spark, t.deliveries, t.trips, wh, day, batch)
    expired, *kept = sorted(loaded)
    for batch in kept:
        found = {(r["dimension"], r["member_id"]) for r in history.dimensions_as_of(spark, wh.root, batch).collect()}
        assert found == members_of(etl.read_as_of(spark, wh, batch))
    assert history.dimensions_as_of(spark, wh.root, expired).isEmpty()


def test_backfill_writes_a_running_control_row_per_day(spark, t, sf0001):
    rows = jobs.etl_backfill(spark, sf0001).collect()
    fact = jobs.etl_daily_load(spark, sf0001)
    assert all(a["total_deliveries"] < b["total_deliveries"] for a, b in zip(rows, rows[1:])) and len(rows) > 10
    whole = etl.control_totals(fact, 1, dt.datetime(2025, 1, 1)).first()
    assert all(rows[-1][c] == whole[c] for c in ("total_deliveries", "total_revenue", "total_fuel_liters"))


def test_each_delivery_is_loaded_or_rejected(spark, sf0001, t):
    loaded = {r[0] for r in jobs.etl_daily_load(spark, sf0001).select("delivery_id").collect()}
    rejected = [r[0] for r in jobs.etl_rejects(spark, sf0001).select("delivery_id").collect()]
    assert len(set(rejected)) == len(rejected) > 0 and not loaded & {*rejected}
    assert loaded | {*rejected} == {r[0] for r in t.deliveries.select("delivery_id").collect()}


def test_daily_kpis_and_route_delays_have_worked_values(spark):
    fact = spark.createDataFrame(
        [(20240301, 1, True, Decimal(10), Decimal("1.5"), Decimal(2), 60, 0), (20240301, 1, False, Decimal(20), None, Decimal(3), 90, 30),
         (20240302, 2, True, Decimal(5), Decimal(1), Decimal(1), 10, None), (20240302, None, True, Decimal(5), Decimal(1), Decimal(1), 20, 99)],
        "date_key int, route_key bigint, is_on_time boolean, revenue_per_delivery decimal(10,2), cost_per_delivery decimal(10,2),"
        " fuel_consumed_liters decimal(10,2), delivery_time_minutes int, delay_minutes int",
    )
    assert [tuple(r) for r in kpis.daily_delivery_kpis(fact).collect()] == [
        (20240301, 2, 1, 1, 30, Decimal("1.5"), 5, 75.0), (20240302, 2, 2, 0, 10, 2, 2, 15.0)]
    routes = spark.createDataFrame([(1, "A", "Bajo", "Local"), (2, "B", "Alto", "Local"), (3, "C", "Alto", "Local")],
                                   "route_key bigint, route_code string, difficulty_level string, route_type string")
    assert [tuple(r) for r in kpis.route_delay_summary(fact, routes).collect()] == [
        ("A", "Bajo", "Local", 2, 1, 15.0, 30), ("B", "Alto", "Local", 1, 0, None, None)]


def test_vehicle_update_keeps_keys_and_rows_that_left(spark):
    day = dt.date(2024, 1, 15)

    def fleet(*rows):
        return spark.createDataFrame([(i, plate, "Van", Decimal(10), "Diesel", day, "active") for i, plate in rows], DDL["vehicles"])

    services = spark.createDataFrame([], DDL["vehicle_maintenance"])
    before = warehouse.dim_vehicle(fleet((5, "AAA111"), (8, "BBB222")), services, day).checkpoint()
    update = fleet((2, "CCC333"), (8, "BBB999"))
    once = warehouse.scd1_upsert(before, update, services, dt.date(2024, 4, 15)).checkpoint()
    assert sorted((r["vehicle_id"], r["vehicle_key"], r["license_plate"], r["age_months"]) for r in once.collect()) == [
        (2, 3, "CCC333", 3), (5, 1, "AAA111", 0), (8, 2, "BBB999", 3)]
    assert same_rows(warehouse.scd1_upsert(once, update, services, dt.date(2024, 4, 15)), once)


def test_ratios_of_large_sums_are_exact(spark):
    big = spark.sql("SELECT CAST('123456789012345678901.50' AS decimal(38,2)) a, CAST(2 AS bigint) b, CAST(0 AS bigint) z")
    row = big.select(decimal_ratio(F.col("a"), F.col("b")), decimal_ratio(F.col("a"), F.col("z"))).first()
    assert tuple(row) == (Decimal("61728394506172839450.75"), None)

"""Quality checks and the ETL against reference SQL, worked cases and laws."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import normalise
from fleetlens import jobs
from fleetlens.plans import etl, quality, warehouse
from fleetlens.session import run_folder

QUALITY = [
    "orphan_trips", "orphan_deliveries", "arrival_before_departure", "overweight_trips", "missing_tracking",
    "quality_report", "table_counts", "deliveries_per_trip_stats", "vehicle_activity",
]


@pytest.mark.parametrize("name", QUALITY)
def test_quality_matches_sql(spark, sf001, duck, name):
    got = normalise(getattr(jobs, name)(spark, sf001).collect())
    want = normalise(duck.sql(getattr(quality, name.upper() + "_SQL")).fetchall())
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_summary_report_written_as_json(spark, sf001):
    row = jobs.summary_report(spark, sf001).collect()
    assert len(row) == 1
    r = row[0]
    assert sum(r.table_counts.values()) == r.total_rows
    assert r.quality_passed is False


@pytest.mark.parametrize("name", ["etl_daily_load", "etl_dimensions", "on_time_split", "etl_rejects"])
def test_etl_matches_sql(spark, sf001, duck, name):
    got = normalise(getattr(jobs, name)(spark, sf001).collect())
    want = normalise(duck.sql(getattr(etl, name.upper() + "_SQL")).fetchall())
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _worked_example(spark):
    """The worked example: four kept deliveries and four that the quality rule drops."""
    d0 = dt.datetime(2024, 1, 1)

    def h(hh, mm=0, day=0):
        return d0 + dt.timedelta(days=day, hours=hh, minutes=mm)

    trips = spark.createDataFrame(
        [
            (1, 1, 1, 1, h(8, 5), h(10, 5), Decimal("1"), Decimal("100"), "completed"),
            (2, 1, 1, 1, h(23, 30), h(5, 30, 1), Decimal("1"), Decimal("100"), "completed"),
            (3, 1, 1, 1, h(9), h(9), Decimal("1"), Decimal("100"), "completed"),
            (4, 1, 1, 1, h(9), h(10), Decimal("1"), Decimal("100"), "completed"),
            (5, 1, 1, 1, h(9), None, Decimal("1"), Decimal("100"), "in_progress"),
            (6, 1, 1, 1, h(9), h(8), Decimal("1"), Decimal("100"), "completed"),
        ],
        "trip_id bigint, vehicle_id bigint, driver_id bigint, route_id bigint, departure_datetime timestamp_ntz, "
        "arrival_datetime timestamp_ntz, fuel_consumed_liters decimal(10,2), total_weight_kg decimal(10,2), "
        "status string",
    )
    rows = [(1, 1, "10"), (2, 1, "100"), (3, 2, "20"), (4, 3, "40"), (5, 1, "0"), (6, 4, "10000"), (7, 5, "5"),
            (8, 6, "5")]
    deliveries = spark.createDataFrame(
        [(i, t, "TN", "c", "a", Decimal(kg), h(8), None, "delivered", True) for i, t, kg in rows]
        + [(1, 1, "TN", "c", "a", Decimal("10"), h(8), None, "delivered", True)],  # an exact repeat
        "delivery_id bigint, trip_id bigint, tracking_number string, customer_name string, delivery_address string, "
        "package_weight_kg decimal(10,2), scheduled_datetime timestamp_ntz, delivered_datetime timestamp_ntz, "
        "delivery_status string, recipient_signature boolean",
    )
    return deliveries, trips


def test_worked_example_and_control_totals(spark):
    deliveries, trips = _worked_example(spark)
    wh = etl.Warehouse(run_folder(spark, "test-etl"))
    run = etl.run_etl(spark, deliveries, trips, wh, 7, dt.datetime(2024, 1, 3))
    fact = {r.delivery_id: r for r in run.fact.collect()}
    assert sorted(fact) == [1, 2, 3, 4]
    assert [fact[i].delivery_time_minutes for i in (1, 2, 3, 4)] == [120.0, 120.0, 360.0, 0.0]
    assert [fact[i].fuel_consumed_liters for i in (1, 2, 3, 4)] == [10.5, 15.0, 11.0, 12.0]
    assert [fact[i].revenue_per_delivery for i in (1, 2, 3, 4)] == [25000.0, 70000.0, 30000.0, 40000.0]
    assert [(fact[i].date_key, fact[i].scheduled_time_key) for i in (1, 3, 4)] == [
        (20240101, 805), (20240102, 2330), (20240101, 900)]
    assert [fact[i].is_on_time for i in (1, 2, 3, 4)] == [True, True, False, True]
    assert fact[1].tracking_number == "TRK-1"
    assert run.metrics == {"records_extracted": 8, "records_transformed": 4, "records_loaded": 4, "errors": 0}
    control = etl.read_control(spark, wh).collect()
    assert len(control) == 1
    c = control[0]
    assert (c.total_deliveries, c.total_revenue, c.total_fuel_liters, c.delayed_deliveries_count) == (
        4, Decimal("165000.00"), Decimal("48.50"), 1)


def test_daily_increment_replay_changes_nothing(spark):
    deliveries, trips = _worked_example(spark)
    wh = etl.Warehouse(run_folder(spark, "test-increment"))
    day = dt.date(2024, 1, 1)
    first = sorted(map(tuple, etl.run_daily_increment(spark, deliveries, trips, wh, day, 1).collect()))
    second = sorted(map(tuple, etl.run_daily_increment(spark, deliveries, trips, wh, day, 1).collect()))
    assert first == second and len(first) == 3
    # The next day skips nothing it has not loaded; deliveries of day 1 are never loaded twice.
    etl.run_daily_increment(spark, deliveries, trips, wh, dt.date(2024, 1, 2), 2)
    all_rows = etl.read_fact(spark, wh)
    assert all_rows.count() == all_rows.select("delivery_id").distinct().count() == 4


def test_tolerant_load_reasons(spark):
    rows = spark.createDataFrame(
        [(1, 1, 10.0, "TRK-1", "delivered"), (2, None, 10.0, "TRK-2", "delivered"),
         (3, 1, 1e12, "TRK-3", "delivered"), (4, 1, 10.0, "x" * 51, "delivered")],
        "delivery_id bigint, trip_id bigint, package_weight_kg double, tracking_number string, delivery_status string",
    ).withColumns({
        "delivery_time_minutes": F.lit(1.5), "delay_minutes": F.lit(2.5), "fuel_consumed_liters": F.lit(1.0),
        "revenue_per_delivery": F.lit(1.0), "etl_batch_id": F.lit(1).cast("bigint"),
    })
    folder = run_folder(spark, "test-tolerant")
    db = f"tolerant_{folder[-12:]}"
    warehouse.create_warehouse(spark, db, folder, (warehouse.FACT,))
    for _ in range(2):  # loading the batch again changes nothing
        got = {r.delivery_id: (r.loaded, r.reason) for r in etl.tolerant_load(spark, rows, f"{db}.{warehouse.FACT}", f"{folder}/aside", 1).collect()}
        assert got == {1: (True, None), 2: (False, "null_key"), 3: (False, "overflow"), 4: (False, "too_long")}
    fact = spark.table(f"{db}.{warehouse.FACT}")
    assert fact.columns[:1] == ["delivery_key"] and len(fact.columns) == 26
    assert [(r.delivery_key, r.delivery_time_minutes, r.delay_minutes, r.is_damaged, r.distance_km, r.etl_batch_id) for r in fact.collect()] == [
        (1, 2, 2, False, None, 1)]
    assert spark.read.parquet(f"{folder}/aside").count() == 3

"""The star schema: worked values of the fact and its views, stable keys, driver history, figures built on it."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators.scd import VALID_FROM_START
from fleetlens.plans import kpis, warehouse
from fleetlens.session import run_folder
from fleetlens.sources.schemas import DDL


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


# Made-up fleet for the test: driver 5 changes surname on 5 March; delivery 12 has no customer, 13 no weight.
ROWS = {
    "vehicles": [(7, "ABC123", "Van", Decimal(1500), "Diesel", dt.date(2023, 3, 1), "active")],
    "drivers": [(5, "E5", "Ana", "Uno", "1", None, None, dt.date(2023, 9, 10), "active")],
    "driver_changes": [(1, 5, dt.date(2024, 3, 5), "E5", "Ana", "Dos", "1", None, None, "active")],
    "routes": [(3, "R3", "A", "B", Decimal(100), Decimal(1), Decimal(9))],
    "vehicle_maintenance": [],
    "customer_accounts": [(1, "tienda sol", "Empresa", "B", None)],
    "holidays": [(dt.date(2024, 3, 6), None), (dt.date(2024, 3, 6), "Feria")],
    "trips": [
        (1, 7, 5, 3, at(4, 8), at(4, 10), Decimal(20), Decimal(50), "completed"),
        (2, 7, 5, 3, at(6, 14, 30), at(6, 15), Decimal(0), Decimal(50), "completed"),
    ],
    "deliveries": [
        (10, 1, None, "Tienda Sol", "x", Decimal(10), at(4, 9), at(4, 9, 10), "delivered", True),
        (10, 1, None, "Tienda Sol", "x", Decimal(10), at(4, 9), at(4, 9, 10), "delivered", True),
        (11, 2, None, " TIENDA SOL", "x", Decimal(20), at(6, 14), at(6, 14, 50), "delivered", None),
        (12, 2, None, None, "x", Decimal(30), at(6, 14), None, "pending", None),
        (13, 2, None, "Otra", "x", None, at(6, 14), None, "pending", None),
    ],
}


def tables(spark, **changed):
    rows = {**ROWS, **changed}
    return SimpleNamespace(**{n: spark.createDataFrame(r, DDL[n]) for n, r in rows.items()})


def build(spark, source, name, previous=None):
    db = f"star_test_{name}_{dt.datetime.now():%H%M%S%f}"
    return warehouse.build_star(spark, source, dt.date(2024, 4, 1), 1, at(7), db, run_folder(spark, "star-test"), previous), db


@pytest.fixture(scope="module")
def star(spark):
    return build(spark, tables(spark), "first")[0]


def test_fact_has_worked_values(star):
    rows = {r["delivery_id"]: r for r in star[warehouse.FACT].collect()}
    assert set(rows) == {10, 11, 12}
    a, b, c = (rows[i] for i in (10, 11, 12))
    assert (a["date_key"], a["scheduled_time_key"], a["delivered_time_key"]) == (20240304, 800, 910)
    assert (a["delivery_time_minutes"], a["delay_minutes"], a["is_on_time"]) == (120, 60, False)
    # fuel 10 * 0.05 + 10 = 10.5; cost (10.5 * 5000 + 1500) / 1; revenue 20000 + 500 * 10; 100 km on 20 litres
    assert (a["fuel_consumed_liters"], a["cost_per_delivery"], a["revenue_per_delivery"]) == (Decimal("10.5"), 54000, 25000)
    assert (a["fuel_efficiency_km_per_liter"], a["deliveries_per_hour"], a["has_signature"]) == (5, Decimal("0.5"), True)
    # three deliveries in half an hour, one of them dropped later; no fuel recorded
    assert (b["deliveries_per_hour"], b["fuel_efficiency_km_per_liter"], b["delay_minutes"]) == (6, None, 0)
    assert a["customer_key"] == b["customer_key"] is not None and c["customer_key"] is None
    assert a["driver_key"] != b["driver_key"] == c["driver_key"]


def test_views_and_segments_have_worked_rows(star):
    sales = warehouse.sales_view(star).collect()
    assert sorted((r["full_date"].day, r["customer_type"], r["revenue_per_delivery"]) for r in sales) == [
        (4, "Empresa", 25000), (6, "Empresa", 30000)]
    operations = warehouse.operations_view(star).collect()
    assert sorted((r["hora"], r["conductor"], r["license_plate"]) for r in operations) == [
        ("08:00", "Ana Uno", "ABC123"), ("14:30", "Ana Dos", "ABC123")]
    segments = {r["customer_type"]: r for r in kpis.customer_segment_margin(star[warehouse.FACT], star["dim_customer"]).collect()}
    assert {k: (r["customers"], r["deliveries"]) for k, r in segments.items()} == {"Empresa": (1, 2), None: (0, 1)}
    days = star["dim_date"].orderBy("date_key").collect()
    assert [(d["date_key"], d["is_holiday"], d["holiday_name"]) for d in days] == [
        (20240304, False, None), (20240305, False, None), (20240306, True, "Feria")]


def test_driver_versions_have_their_own_figures(star):
    found = [tuple(r) for r in star["dim_driver"].orderBy("valid_from").select("full_name", "experience_months", "performance_category").collect()]
    assert found == [("Ana Uno", 5, "Alto"), ("Ana Dos", 6, "Bajo")]


def test_rebuild_keeps_keys_and_numbers_new_members_after_them(spark, star):
    new = (14, 1, None, "Abeja", "x", Decimal(1), at(4, 9), None, "pending", None)
    renamed = [r[:3] + ("TIENDA SOL",) + r[4:] if r[0] == 10 else r for r in ROWS["deliveries"]]
    early = (2, 5, dt.date(2024, 3, 2), "E5", "Ana", "Cero", "1", None, None, "active")
    again, _ = build(spark, tables(spark, deliveries=renamed + [new], driver_changes=ROWS["driver_changes"] + [early]), "again", star)
    moved = {(r["dimension"], r["member"].strip().lower()): r for r in warehouse.refreshed_members(star, again).collect()}
    assert all(r["key_before"] == r["key_after"] for r in moved.values() if not r["is_new"])
    assert [k for k, r in moved.items() if r["is_new"]] == [("dim_customer", "abeja")]
    assert moved["dim_customer", "abeja"]["key_after"] == 3
    before, after = ({r["valid_from"]: r["driver_key"] for r in s["dim_driver"].collect()} for s in (star, again))
    assert len(after) == 3 and before.items() <= after.items() and after[VALID_FROM_START] == 1


def test_refresh_keeps_keys_of_real_tables(spark, sf0001):
    rows = jobs.star_refresh(spark, sf0001)
    old, new = rows.filter("NOT is_new"), rows.filter("is_new")
    assert old.count() > 0 and new.count() > 0 and old.filter("key_before <> key_after").count() == 0
    assert rows.groupBy("dimension", "key_after").count().filter("count > 1").count() == 0


def test_star_build_counts_written_rows(spark, sf0001):
    counts = {r["table_name"]: r["row_count"] for r in jobs.star_schema_build(spark, sf0001).collect()}
    assert counts["dim_time"] == 1440 and counts[warehouse.FACT] == jobs.etl_daily_load(spark, sf0001).count() > 0


def test_figures_match_sql(spark, sf001, duck):
    from conftest import normalise

    for name in ["route_profitability", "holiday_impact", "shift_workload"]:
        got = normalise(getattr(jobs, name)(spark, sf001).collect())
        want = normalise(duck.sql(getattr(kpis, name.upper() + "_SQL")).fetchall())
        assert sorted(got, key=repr) == sorted(want, key=repr), name


def test_monthly_trend_covers_the_fact_and_skips_no_month(spark):
    kept = spark.createDataFrame(
        [(at(4), 100.0), (at(5), 400.0), (dt.datetime(2024, 4, 1), 360.0), (dt.datetime(2024, 6, 1), 1.0)],
        "arrival_datetime timestamp_ntz, minutes double",
    )
    rows = kpis.on_time_trend(kept).collect()
    assert [(r["month"].month, r["on_time"], r["late"], r["change"]) for r in rows] == [(3, 1, 1, None), (4, 1, 0, 0.5), (6, 1, 0, None)]
    assert kpis.on_time_trend(kept.filter(F.lit(False))).count() == 0

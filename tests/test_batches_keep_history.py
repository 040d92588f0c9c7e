"""Later batches leave earlier ones alone, whatever the session's overwrite mode; ranks and archives are exact."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators.ranking import global_rank
from fleetlens.plans import etl, telemetry
from fleetlens.session import run_folder
from fleetlens.sources import storage
from fleetlens.sources.schemas import schema
from fleetlens.sources.tables import Tables


@pytest.fixture
def static_overwrite(spark):
    """The overwrite mode of a session that sets nothing."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "static")
    yield
    spark.conf.set(key, before)


def test_control_row_counts_batches_of_a_backfill_and_batches_without_totals(spark, sf0001):
    t = Tables(spark, sf0001)
    filled, copied = (etl.Warehouse(run_folder(spark, "totals-test")) for _ in range(2))
    fact = etl.backfill_days(spark, t.deliveries, t.trips, filled)
    assert spark.read.parquet(filled.path("batch_totals")).count() == fact.select("etl_batch_id").distinct().count()
    fact.write.partitionBy("etl_batch_id").parquet(copied.fact)
    for wh in (filled, copied):
        etl.run_daily_increment(spark, t.deliveries, t.trips, wh, etl.latest_arrival_day(t.trips), 99999999)
        row = etl.read_control(spark, wh).filter("batch_id = 99999999").first()
        assert row["total_deliveries"] == fact.count() > 0
        assert row["total_revenue"] == etl.control_totals(fact, 1, dt.datetime(2025, 1, 1)).first()["total_revenue"]


def test_days_accumulate_and_a_replay_changes_nothing(spark, sf001, static_overwrite):
    t = Tables(spark, sf001)
    wh = etl.Warehouse(run_folder(spark, "days-test"))
    last = etl.latest_arrival_day(t.trips)
    days = [last - dt.timedelta(days=k) for k in (2, 1, 1)]
    sizes = [etl.run_daily_increment(spark, t.deliveries, t.trips, wh, d, int(d.strftime("%Y%m%d"))).count() for d in days]
    assert min(sizes) > 0 and sizes[1] == sizes[2]
    fact = etl.read_fact(spark, wh)
    assert fact.count() == sizes[0] + sizes[1]
    control = {r["batch_id"]: r["total_deliveries"] for r in etl.read_control(spark, wh).collect()}
    assert sorted(control.values()) == [sizes[0], sizes[0] + sizes[1]]


def test_rank_counts_rows_before_a_value(spark):
    df = spark.createDataFrame([(1.0, "a")] * 500 + [(None, "b"), (None, "c"), (0.5, "d"), (7.0, "e")], "v double, name string")
    ranks = {(r["v"], r["rank"]) for r in global_rank(df, "v").collect()}
    assert ranks == {(0.5, 1), (1.0, 2), (7.0, 502), (None, 503)}
    many = global_rank(spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("v"), "id"), "v")
    assert many.agg(F.countDistinct("rank")).first()[0] == 200_000


def test_csv_archive_keeps_blanks_and_backslashes(spark):
    texts = [" a ", "\\N", "\\", "", None, "x\ny", '"q"', "\\\\N"]
    columns = schema("deliveries")
    rows = [tuple(i if f.name == "delivery_id" else x if f.name == "delivery_address" else None for f in columns.fields) for i, x in enumerate(texts)]
    path = run_folder(spark, "csv-test")
    storage.archive_csv(spark.createDataFrame(rows, columns), path)
    back = storage.read_csv_archive(spark, path, "deliveries").orderBy("delivery_id")
    assert [r["delivery_address"] for r in back.collect()] == texts


def test_standstill_ping_has_no_estimate(spark):
    ping = "1 event_id, 5 vehicle_id, timestamp'2025-01-01 00:00:00' ts, named_struct('lat', 1D, 'lon', 1D) current_location"
    pings = spark.sql(f"SELECT {ping}, named_struct('lat', 2D, 'lon', 2D) destination, v current_speed_kmh FROM VALUES (1e-8D), (0D), (50D) AS t(v)")
    found = {r["speed_kmh"]: r["estimated_minutes"] for r in telemetry.estimate_eta(pings).collect()}
    assert found[1e-8] is None and found[0.0] is None and found[50.0] > 0


def test_deviations_by_route_add_up_to_the_alerts(spark, sf001):
    total = jobs.route_deviation_by_route(spark, sf001).agg(F.sum("deviated_pings")).first()[0]
    alerts = jobs.detect_route_deviation(spark, sf001).where("status_code = 200 AND is_deviated").count()
    assert total == alerts > 0


def test_customer_keys_are_unique_and_cover_the_fact(spark, sf001):
    keys = [r[0] for r in jobs.dim_customer(spark, sf001).select("customer_key").collect()]
    assert len(set(keys)) == len(keys)
    used = {r[0] for r in jobs.fact_full(spark, sf001).select("customer_key").distinct().collect()} - {None}
    assert used and used <= set(keys)

"""Runnable jobs: one function per report or pipeline, taking ``(spark, base)``.

``base`` is the folder holding the tables as ``<name>.parquet``. Each job reads
what it needs with declared schemas and returns the result as a DataFrame;
jobs that load tables write them under a new folder inside the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from fleetlens.functions.expressions import is_missing_id
from fleetlens.operators import scd
from fleetlens.plans import etl, history, kpis, quality, reports, telemetry, warehouse
from fleetlens.session import run_folder
from fleetlens.sources.schemas import OPERATIONAL_TABLES
from fleetlens.sources import storage
from fleetlens.sources.tables import Tables
from fleetlens.streaming import jobs as streams


def _as_of(t: Tables, as_of: dt.date | None) -> dt.date:
    return as_of or reports.data_today(t.trips)


# ---------------------------------------------------------------- reports


def fleet_composition(spark: SparkSession, base: str) -> DataFrame:
    return reports.fleet_composition(Tables(spark, base).vehicles)


def expiring_licenses(spark: SparkSession, base: str, as_of: dt.date | None = None, days: int = 60) -> DataFrame:
    t = Tables(spark, base)
    return reports.expiring_licenses(t.drivers, _as_of(t, as_of), days)


def maintenance_due(spark: SparkSession, base: str, as_of: dt.date | None = None, days: int = 30) -> DataFrame:
    t = Tables(spark, base)
    return reports.maintenance_due(t.vehicle_maintenance, t.vehicles, _as_of(t, as_of), days)


def trips_by_status(spark: SparkSession, base: str) -> DataFrame:
    return reports.trips_by_status(Tables(spark, base).trips)


def deliveries_by_city(spark: SparkSession, base: str, as_of: dt.date | None = None, months: int = 2) -> DataFrame:
    t = Tables(spark, base)
    return reports.deliveries_by_city(t.deliveries, t.trips, t.routes, _as_of(t, as_of), months)


def driver_workload(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.driver_workload(t.drivers, t.trips)


def driver_productivity(spark: SparkSession, base: str, as_of: dt.date | None = None, months: int = 6) -> DataFrame:
    t = Tables(spark, base)
    return reports.driver_productivity(t.drivers, t.trips, t.deliveries, _as_of(t, as_of), months)


def route_fuel_per_km(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.route_fuel_per_km(t.routes, t.trips)


def undelivered_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.undelivered_by_weekday(t.deliveries, t.trips)


def maintenance_cost_per_km(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.maintenance_cost_per_km(t.vehicles, t.vehicle_maintenance, t.trips, t.routes)


def driver_efficiency_rank(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.driver_efficiency_rank(t.drivers, t.trips)


def weekly_trip_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.weekly_trip_trend(Tables(spark, base).trips)


def delivery_hour_pivot(spark: SparkSession, base: str) -> DataFrame:
    return reports.delivery_hour_pivot(Tables(spark, base).deliveries)


def late_deliveries_by_weekday_fixed(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.late_deliveries_by_weekday_fixed(t.deliveries, t.trips)


def maintenance_cost_per_km_fixed(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.maintenance_cost_per_km_fixed(t.vehicles, t.vehicle_maintenance, t.trips, t.routes)


def maintenance_cost_per_type_fixed(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.maintenance_cost_per_type_fixed(t.vehicles, t.vehicle_maintenance, t.trips, t.routes)


def driver_efficiency_rank_fixed(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.driver_efficiency_rank_fixed(t.drivers, t.trips, t.routes)


def weekly_trip_trend_fixed(spark: SparkSession, base: str) -> DataFrame:
    return reports.weekly_trip_trend_fixed(Tables(spark, base).trips)


# ---------------------------------------------------------------- data quality and profiling


def orphan_trips(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.orphan_trips(t.trips, t.vehicles)


def orphan_deliveries(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.orphan_deliveries(t.deliveries, t.trips)


def arrival_before_departure(spark: SparkSession, base: str) -> DataFrame:
    return quality.arrival_before_departure(Tables(spark, base).trips)


def overweight_trips(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.overweight_trips(t.trips, t.vehicles)


def missing_tracking(spark: SparkSession, base: str) -> DataFrame:
    return quality.missing_tracking(Tables(spark, base).deliveries)


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """The five checks; the overall verdict is logged, and failing checks never stop the run."""
    t = Tables(spark, base)
    report = quality.quality_report(t.trips, t.vehicles, t.deliveries).cache()
    quality.quality_verdict(report)
    return report


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.table_counts({n: t.get(n) for n in OPERATIONAL_TABLES})


def deliveries_per_trip_stats(spark: SparkSession, base: str) -> DataFrame:
    return quality.deliveries_per_trip_stats(Tables(spark, base).deliveries)


def vehicle_activity(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.vehicle_activity(t.vehicles, t.trips)


def summary_report(
    spark: SparkSession, base: str, path: str | None = None, generated_at: dt.datetime | None = None
) -> DataFrame:
    """Write the operational summary as one JSON document and return it as read back."""
    t = Tables(spark, base)
    verdict = quality.quality_verdict(quality.quality_report(t.trips, t.vehicles, t.deliveries))
    summary = quality.summary_report(
        {n: t.get(n) for n in OPERATIONAL_TABLES}, verdict, generated_at or dt.datetime.now(dt.timezone.utc)
    )
    target = path or f"{run_folder(spark, 'summary_report')}/summary.json"
    quality.write_summary(summary, target)
    return quality.read_summary(spark, target)


# ---------------------------------------------------------------- ETL

# Batch id used when a job is run without one.
DEFAULT_BATCH_ID = 1


def _etl_run(spark: SparkSession, base: str, batch_id: int, run_time: dt.datetime | None) -> etl.EtlRun:
    t = Tables(spark, base)
    wh = etl.Warehouse(run_folder(spark, "etl"))
    return etl.run_etl(spark, t.deliveries, t.trips, wh, batch_id, run_time)


def etl_daily_load(
    spark: SparkSession, base: str, batch_id: int = DEFAULT_BATCH_ID, run_time: dt.datetime | None = None
) -> DataFrame:
    """Run the whole ETL into a new warehouse folder; return the batch's fact rows as written."""
    return _etl_run(spark, base, batch_id, run_time).fact


def etl_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Dimension members derived from the kept rows of one run."""
    t = Tables(spark, base)
    return etl.etl_dimensions(_kept(t))


def on_time_split(spark: SparkSession, base: str, batch_id: int = DEFAULT_BATCH_ID) -> DataFrame:
    return etl.on_time_split(_etl_run(spark, base, batch_id, None).fact)


def control_totals(
    spark: SparkSession, base: str, batch_id: int = DEFAULT_BATCH_ID, run_time: dt.datetime | None = None
) -> DataFrame:
    """The control row appended by one load into an empty warehouse, as read back."""
    run = _etl_run(spark, base, batch_id, run_time)
    return etl.read_control(spark, run.warehouse).filter(F.col("batch_id") == run.batch_id)


def etl_metrics(spark: SparkSession, base: str, batch_id: int = DEFAULT_BATCH_ID) -> DataFrame:
    """Counters of one load into an empty warehouse: extracted, transformed, loaded, errors."""
    run = _etl_run(spark, base, batch_id, None)
    return etl.metrics_frame(spark, run.metrics)


def etl_daily_increment(
    spark: SparkSession, base: str, day: dt.date | None = None, batch_id: int | None = None
) -> DataFrame:
    """Load one arrival day (default: the latest) as its own batch into a new warehouse.

    The day is loaded twice with the same batch id; the second run replaces
    the batch's partition with the same rows, which is what is returned.
    """
    t = Tables(spark, base)
    wh = etl.Warehouse(run_folder(spark, "etl_increment"))
    day = day or etl.latest_arrival_day(t.trips)
    batch_id = batch_id if batch_id is not None else int(day.strftime("%Y%m%d"))
    etl.run_daily_increment(spark, t.deliveries, t.trips, wh, day, batch_id)
    return etl.run_daily_increment(spark, t.deliveries, t.trips, wh, day, batch_id)


def fact_as_of_batch(spark: SparkSession, base: str, batch_id: int | None = None) -> DataFrame:
    """Fact rows as they stood after batch ``batch_id`` of a day-by-day load of every arrival day.

    Default ``batch_id``: the day 30 days before the latest arrival day, the
    oldest point the 30-day history keeps.
    """
    wh = _backfilled(spark, base)
    if batch_id is None:
        batch_id = int((etl.latest_arrival_day(Tables(spark, base).trips) - dt.timedelta(days=30)).strftime("%Y%m%d"))
    return etl.read_as_of(spark, wh, batch_id)


def tolerant_fact_load(spark: SparkSession, base: str, batch_id: int = DEFAULT_BATCH_ID) -> DataFrame:
    """Load the ETL's rows into the 26-column warehouse fact; rejects go to a quarantine table."""
    run = _etl_run(spark, base, batch_id, None)
    folder = run_folder(spark, "warehouse")
    db = _db_name(folder)
    warehouse.create_warehouse(spark, db, folder, (warehouse.FACT,))
    return etl.tolerant_load(spark, run.fact, f"{db}.{warehouse.FACT}", f"{folder}/fact_quarantine", batch_id)


def _backfilled(spark: SparkSession, base: str) -> etl.Warehouse:
    t = Tables(spark, base)
    wh = etl.Warehouse(run_folder(spark, "etl_history"))
    etl.backfill_days(spark, t.deliveries, t.trips, wh)
    return wh


def etl_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Load the whole history into an empty warehouse, one batch per arrival day; return the control rows."""
    return etl.read_control(spark, _backfilled(spark, base)).orderBy("batch_id")


def dimensions_as_of_batch(spark: SparkSession, base: str) -> DataFrame:
    """Dimension members after each daily load of the last 30 days."""
    return history.dimensions_as_of_batches(spark, _backfilled(spark, base).root)


def etl_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Write every delivery that the ETL leaves out, with its reason, to a quarantine table; return it."""
    t = Tables(spark, base)
    folder = run_folder(spark, "etl_rejects")
    etl.rejects(t.deliveries, t.trips).write.parquet(folder)
    return spark.read.parquet(folder)


# ---------------------------------------------------------------- warehouse


def _db_name(folder: str) -> str:
    return "fleet_wh_" + folder.rsplit("-", 1)[-1]


def dim_vehicle(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base)
    return warehouse.dim_vehicle(t.vehicles, t.vehicle_maintenance, _as_of(t, as_of))


def dim_driver(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base)
    return warehouse.dim_driver(t.drivers, t.trips, t.deliveries, _as_of(t, as_of))


def driver_performance_history(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base)
    versions = warehouse.driver_scd2(t.drivers, t.driver_changes).checkpoint()
    return warehouse.driver_performance_history(versions, t.trips, t.deliveries, _as_of(t, as_of))


def dim_date(spark: SparkSession, base: str) -> DataFrame:
    """The calendar of the fact's arrival dates with the holidays."""
    t = Tables(spark, base)
    return warehouse.calendar_of(spark, _kept(t), t.holidays)


def dim_route(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.dim_route(Tables(spark, base).routes)


def dim_customer(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return warehouse.dim_customer(t.deliveries, t.trips, t.routes, t.customer_accounts)


def dimension_surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle keys assigned on an empty key map, then re-assigned with that map: the second run keeps them."""
    vehicles = Tables(spark, base).vehicles
    first = scd.assign_keys(None, vehicles, "vehicle_id", "vehicle_key").checkpoint()
    return scd.assign_keys(first, vehicles, "vehicle_id", "vehicle_key")


def vehicle_scd1_upsert(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    """Type 1 update of a vehicle dimension built a year earlier with today's vehicles.

    The earlier dimension is written as a snapshot; the update is written as a
    new snapshot next to it and returned as read back.
    """
    t = Tables(spark, base)
    as_of = _as_of(t, as_of)
    folder = run_folder(spark, "dim_vehicle")
    earlier = warehouse.dim_vehicle(t.vehicles, t.vehicle_maintenance, as_of - dt.timedelta(days=365))
    earlier.write.parquet(f"{folder}/snapshot=0")
    current = spark.read.parquet(f"{folder}/snapshot=0")
    warehouse.scd1_upsert(current, t.vehicles, t.vehicle_maintenance, as_of).write.parquet(f"{folder}/snapshot=1")
    return spark.read.parquet(f"{folder}/snapshot=1").select(*warehouse.VEHICLE_DIM_COLUMNS)


def driver_scd2_merge(spark: SparkSession, base: str) -> DataFrame:
    """Driver versions after merging the change feed, written as a new snapshot and read back."""
    t = Tables(spark, base)
    folder = run_folder(spark, "dim_driver")
    warehouse.driver_scd2(t.drivers, t.driver_changes).write.parquet(f"{folder}/snapshot=1")
    return spark.read.parquet(f"{folder}/snapshot=1").select(*warehouse.DRIVER_VERSION_COLUMNS)


def _star(spark: SparkSession, base: str, as_of: dt.date | None = None, batch_id: int = DEFAULT_BATCH_ID,
          run_time: dt.datetime | None = None) -> tuple[dict[str, DataFrame], str]:
    """The star of the tables under ``base`` in a new database, and the name of that database."""
    t = Tables(spark, base)
    folder = run_folder(spark, "star")
    db = _db_name(folder)
    return warehouse.build_star(spark, t, _as_of(t, as_of), batch_id, run_time or dt.datetime.now(), db, folder), db


def fact_full(spark: SparkSession, base: str, batch_id: int = DEFAULT_BATCH_ID,
              run_time: dt.datetime | None = None) -> DataFrame:
    star, _ = _star(spark, base, None, batch_id, run_time)
    return star[warehouse.FACT].select(*warehouse.FACT_FULL_COLUMNS)


def sales_view(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.sales_view(_star(spark, base)[0])


def operations_view(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.operations_view(_star(spark, base)[0])


def star_schema_build(spark: SparkSession, base: str, as_of: dt.date | None = None,
                      batch_id: int = DEFAULT_BATCH_ID, run_time: dt.datetime | None = None) -> DataFrame:
    """Build and write the whole star as catalog tables; return rows written per table."""
    star, db = _star(spark, base, as_of, batch_id, run_time)
    warehouse.write_table(spark, db, warehouse.FACT, star[warehouse.FACT])
    return warehouse.row_counts(warehouse.read_star(spark, db))


def star_refresh(spark: SparkSession, base: str, cutoff: dt.date = dt.date(2024, 2, 1)) -> DataFrame:
    """Build the dimensions as of ``cutoff``, refresh the star with all later data, and list every member's keys."""
    t = Tables(spark, base)
    as_of = _as_of(t, None)
    earlier = SimpleNamespace(
        routes=t.routes,
        trips=t.trips,
        customer_accounts=t.customer_accounts,
        vehicle_maintenance=t.vehicle_maintenance,
        vehicles=t.vehicles.filter(F.col("acquisition_date") < F.lit(cutoff)),
        drivers=t.drivers.filter(F.col("hire_date") < F.lit(cutoff)),
        driver_changes=t.driver_changes.filter(F.col("effective_date") < F.lit(cutoff)),
        deliveries=t.deliveries.filter(F.col("scheduled_datetime") < F.lit(cutoff)),
    )
    first, second = run_folder(spark, "star"), run_folder(spark, "star")
    before = warehouse.build_dimensions(spark, earlier, as_of, _db_name(first), first)
    db = _db_name(second)
    after = warehouse.build_star(spark, t, as_of, DEFAULT_BATCH_ID, dt.datetime.now(), db, second, previous=before)
    warehouse.write_table(spark, db, warehouse.FACT, after[warehouse.FACT])
    warehouse.require_known_keys(warehouse.read_star(spark, db))
    return warehouse.refreshed_members(before, after)


def star_constraint_check(spark: SparkSession, base: str) -> DataFrame:
    """Key checks on the star as written."""
    star, db = _star(spark, base)
    warehouse.write_table(spark, db, warehouse.FACT, star[warehouse.FACT])
    return warehouse.constraint_check(warehouse.read_star(spark, db))


def warehouse_setup(spark: SparkSession, base: str) -> DataFrame:
    """Create an empty typed warehouse in a new folder; list its tables and column counts."""
    folder = run_folder(spark, "warehouse")
    return warehouse.create_warehouse(spark, _db_name(folder), folder)


def role_dataset_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish the sales and operations views as separate datasets (twice: the second replaces the first)."""
    star, _ = _star(spark, base)
    views = {"SALES_ANALYST": warehouse.sales_view(star), "OPERATIONS_ANALYST": warehouse.operations_view(star)}
    folder = run_folder(spark, "published")
    db = _db_name(folder)
    warehouse.publish_role_datasets(spark, views, db, folder, "1")
    return warehouse.publish_role_datasets(spark, views, db, folder, "2")


def point_in_time_driver_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each kept delivery with the driver version valid on its trip's departure date."""
    t = Tables(spark, base)
    kept = (
        etl.derive_kpis(etl.extract(t.deliveries, t.trips, etl.FACT_SOURCE_COLUMNS))
        .filter(etl.quality_rule())
        .select("delivery_id", "driver_id", F.to_date("departure_datetime").alias("departure_date"))
    )
    versions = warehouse.driver_scd2(t.drivers, t.driver_changes)
    return scd.point_in_time(kept, versions, "driver_id", "departure_date", ["driver_key", "status"])


def daily_delivery_kpis(spark: SparkSession, base: str) -> DataFrame:
    return kpis.daily_delivery_kpis(fact_full(spark, base))


def route_delay_summary(spark: SparkSession, base: str) -> DataFrame:
    star, _ = _star(spark, base)
    return kpis.route_delay_summary(star[warehouse.FACT], star["dim_route"])


def customer_segment_margin(spark: SparkSession, base: str) -> DataFrame:
    star, _ = _star(spark, base)
    return kpis.customer_segment_margin(star[warehouse.FACT], star["dim_customer"])


def route_profitability(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return kpis.route_profitability(t.routes, t.trips, t.deliveries)


def _kept(t: Tables) -> DataFrame:
    """The delivery rows that the ETL keeps, with their figures."""
    return etl.derive_kpis(etl.extract(t.deliveries, t.trips, etl.FACT_SOURCE_COLUMNS)).filter(etl.quality_rule())


def on_time_trend(spark: SparkSession, base: str, limit_minutes: float = kpis.ON_TIME_LIMIT_MINUTES) -> DataFrame:
    return kpis.on_time_trend(_kept(Tables(spark, base)), limit_minutes)


def shift_workload(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return kpis.shift_workload(t.trips, t.deliveries)


def holiday_impact(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return kpis.holiday_impact(spark, t.deliveries, t.holidays)


def driver_scorecard(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    t = Tables(spark, base)
    return kpis.driver_scorecard(t.drivers, t.trips, t.deliveries, t.routes, _as_of(t, as_of))


# ---------------------------------------------------------------- telemetry


def delivery_latest_status(spark: SparkSession, base: str) -> DataFrame:
    """Run the status-update stream over the whole update feed; return the status store it keeps."""
    folder = run_folder(spark, "delivery_status")
    streams.delivery_status_stream(spark, base, f"{folder}/state", f"{folder}/checkpoint")
    return streams.read_delivery_status(spark, f"{folder}/state")


def verify_deliveries(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Answer all verification requests from the stored status of deliveries.

    ``state`` is a status store that :func:`streaming.jobs.delivery_status_stream` keeps. Without one, the
    update feed is run into a new store first.
    """
    requests = Tables(spark, base).verify_requests
    if state is None:
        folder = run_folder(spark, "delivery_status")
        state = f"{folder}/state"
        streams.delivery_status_stream(spark, base, state, f"{folder}/checkpoint")
    asked = requests.filter(~is_missing_id("delivery_id"))
    return telemetry.verify_deliveries(requests, streams.delivery_states(state).read_for(asked))


def delivery_status_merge(spark: SparkSession, base: str) -> DataFrame:
    """Write the deliveries with their current status, and updates of unknown deliveries apart; return the former."""
    t = Tables(spark, base)
    folder = run_folder(spark, "deliveries_merged")
    streams.delivery_status_stream(spark, base, f"{folder}/state", f"{folder}/checkpoint")
    store = streams.read_delivery_status(spark, f"{folder}/state")
    telemetry.merge_delivery_status(t.deliveries, store).write.parquet(f"{folder}/deliveries")
    store.join(t.deliveries.select("delivery_id"), "delivery_id", "left_anti").write.parquet(f"{folder}/unknown_updates")
    return spark.read.parquet(f"{folder}/deliveries")


def estimate_eta(spark: SparkSession, base: str) -> DataFrame:
    pings = telemetry.unique_pings(Tables(spark, base).vehicle_pings)
    return telemetry.estimate_eta(pings).select(*telemetry.ETA_COLUMNS)


def vehicle_latest_state(spark: SparkSession, base: str) -> DataFrame:
    """Run the vehicle state stream over all pings; return the state table it keeps."""
    folder = run_folder(spark, "vehicle_state")
    streams.vehicle_state_stream(spark, base, f"{folder}/state", f"{folder}/checkpoint")
    return streams.read_vehicle_state(spark, f"{folder}/state")


def active_trip_board(spark: SparkSession, base: str) -> DataFrame:
    """The dispatch board, read from the stored states of vehicles and deliveries."""
    t = Tables(spark, base)
    return telemetry.active_trip_board(
        t.trips, t.routes, t.deliveries, vehicle_latest_state(spark, base), delivery_latest_status(spark, base)
    )


def deviation_incidents(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return telemetry.deviation_incidents(
        telemetry.detect_route_deviation(telemetry.unique_pings(t.vehicle_pings), t.route_waypoints)
    )


def detect_route_deviation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return telemetry.detect_route_deviation(telemetry.unique_pings(t.vehicle_pings), t.route_waypoints).select(
        *telemetry.DEVIATION_COLUMNS
    )


def route_deviation_by_route(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    found = telemetry.detect_route_deviation(telemetry.unique_pings(t.vehicle_pings), t.route_waypoints)
    return telemetry.route_deviation_by_route(found, t.routes)


def deviation_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Run the alerting stream over all pings; return the alert history it stored."""
    folder = run_folder(spark, "alerts")
    streams.deviation_alerts(spark, base, f"{folder}/history", f"{folder}/topic", f"{folder}/checkpoint")
    return streams.read_alerts(spark, f"{folder}/history")


def eta_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Run the windowed ETA stream over all pings; return one row per window and vehicle."""
    folder = run_folder(spark, "eta_refresh")
    streams.eta_refresh(spark, base, f"{folder}/log", f"{folder}/checkpoint")
    return streams.read_eta_windows(spark, f"{folder}/log").select(
        "window_start", "window_end", "vehicle_id", "event_id", "eta", "estimated_minutes", "distance_km"
    )


def gps_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Run the ping ingest stream; return the stored pings."""
    folder = run_folder(spark, "gps")
    streams.gps_ingest(spark, base, f"{folder}/pings", f"{folder}/checkpoint")
    return streams.read_pings(spark, f"{folder}/pings")


# ---------------------------------------------------------------- storage


def operational_migration(spark: SparkSession, base: str) -> DataFrame:
    """Copy the six operational tables to a new analytics store (twice: the second run replaces the first)."""
    t = Tables(spark, base)
    folder = run_folder(spark, "migration")
    sources = {n: t.get(n) for n in OPERATIONAL_TABLES}
    storage.migrate_tables(spark, sources, _db_name(folder), folder, "1")
    return storage.migrate_tables(spark, sources, _db_name(folder), folder, "2")


def operational_append(spark: SparkSession, base: str) -> DataFrame:
    """Append trips and deliveries day by day into empty tables; return deliveries as read back."""
    t = Tables(spark, base)
    folder = run_folder(spark, "append")
    storage.append_by_day(t.trips, t.deliveries, f"{folder}/trips", f"{folder}/deliveries")
    return storage.read_appended(spark, f"{folder}/deliveries", "deliveries")


def cold_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive trips and deliveries as CSV and pings as JSON lines, read all back and compare; return deliveries."""
    t = Tables(spark, base)
    folder = run_folder(spark, "archive")
    storage.archive_csv(t.trips, f"{folder}/trips_csv")
    storage.archive_csv(t.deliveries, f"{folder}/deliveries_csv")
    storage.archive_json(t.vehicle_pings, f"{folder}/vehicle_pings_json")
    copies = {n: storage.read_csv_archive(spark, f"{folder}/{n}_csv", n) for n in ("trips", "deliveries")}
    copies["vehicle_pings"] = storage.read_json_archive(spark, f"{folder}/vehicle_pings_json", "vehicle_pings")
    for name, copy in copies.items():
        storage.require_same_rows(copy, t.get(name), name)
    return copies["deliveries"]


def raw_json_staging(spark: SparkSession, base: str, load_timestamp: dt.datetime | None = None) -> DataFrame:
    """Land the ETL extract as raw JSON lines, stage them as variants, and return the staging table."""
    t = Tables(spark, base)
    folder = run_folder(spark, "staging")
    storage.render_json_lines(etl.extract(t.deliveries, t.trips)).write.text(f"{folder}/landing")
    staged = storage.stage_raw(spark.read.text(f"{folder}/landing"), load_timestamp or dt.datetime.now())
    staged.write.mode("append").parquet(f"{folder}/staging_daily_load")
    return spark.read.parquet(f"{folder}/staging_daily_load")


def trip_delivery_layout(spark: SparkSession, base: str, buckets: int = 16) -> DataFrame:
    """Lay trips out by departure month and trip bucket, deliveries by trip bucket; return trips as read back."""
    t = Tables(spark, base)
    folder = run_folder(spark, "layout")
    db = _db_name(folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{folder}'")
    storage.write_trip_layout(t.trips, f"{db}.trips", f"{folder}/trips", buckets)
    storage.write_delivery_buckets(spark, t.deliveries, f"{db}.deliveries", f"{folder}/deliveries", buckets)
    cols = [f.name for f in t.trips.schema.fields]
    return spark.table(f"{db}.trips").select(*cols, "departure_month")


def delivered_subset(spark: SparkSession, base: str) -> DataFrame:
    """Write completed deliveries in delivery-time order; return the copy as read back."""
    t = Tables(spark, base)
    folder = run_folder(spark, "delivered")
    storage.write_delivered_subset(t.deliveries, folder)
    return spark.read.schema(t.deliveries.schema).parquet(folder)

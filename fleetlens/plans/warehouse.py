"""The star schema: dimensions, the complete delivery fact, audience views and checks.

Dimensions are small next to the fact and are joined to it by key; Spark's
adaptive execution broadcasts a dimension when its measured size is under the
broadcast threshold and falls back to a shuffled join otherwise, so no join
here forces a broadcast of a table whose size grows with the data.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.expressions import (
    date_key,
    iso_weekday,
    minutes_between,
    round_half_even,
    time_key,
    whole_months,
)
from fleetlens.functions.text import name_key
from fleetlens.operators.median import median_of
from fleetlens.operators.scd import VALID_FROM_START, VALID_TO_OPEN, assign_keys, point_in_time, scd2_merge
from fleetlens.operators.task_size import join_by_rows, task_count
from fleetlens.plans import etl
from fleetlens.plans.reports import is_late
from fleetlens.session import checkpoint_dir

# Thresholds of the dimension categories (parameters of this project, with these defaults).
DRIVER_CATEGORY_BOUNDS = (0.9, 0.7)  # on-time share for 'Alto', then 'Medio'; below is 'Bajo'
ROUTE_DIFFICULTY_HOURS = (6, 12)  # under 6 h 'Fácil', under 12 h 'Medio', else 'Difícil'
ROUTE_INTERCITY_KM = 200  # at least this far between two cities is 'Interurbana', else 'Rural'
CUSTOMER_CATEGORY_DELIVERIES = (50, 10)  # at least 50 'Premium', at least 10 'Regular', else 'Ocasional'
DEFAULT_CUSTOMER_TYPE = "Individual"
EXCLUDED_SALES_TYPE = "Gobierno"

VEHICLE_DIM_COLUMNS = [
    "vehicle_key", "vehicle_id", "license_plate", "vehicle_type", "capacity_kg", "fuel_type", "acquisition_date",
    "age_months", "status", "last_maintenance_date", "valid_from", "valid_to", "is_current",
]
DRIVER_DIM_COLUMNS = [
    "driver_key", "driver_id", "employee_code", "full_name", "license_number", "license_expiry", "phone",
    "hire_date", "experience_months", "status", "performance_category", "valid_from", "valid_to", "is_current",
]
DRIVER_VERSION_COLUMNS = [
    "driver_key", "driver_id", "employee_code", "full_name", "license_number", "license_expiry", "phone",
    "hire_date", "status", "valid_from", "valid_to", "is_current",
]
DRIVER_TRACKED = ["employee_code", "first_name", "last_name", "license_number", "license_expiry", "phone", "status"]
ROUTE_DIM_COLUMNS = [
    "route_key", "route_id", "route_code", "origin_city", "destination_city", "distance_km",
    "estimated_duration_hours", "toll_cost", "difficulty_level", "route_type",
]
CUSTOMER_DIM_COLUMNS = [
    "customer_key", "customer_id", "customer_name", "customer_type", "city", "first_delivery_date",
    "total_deliveries", "customer_category",
]
FACT_FULL_COLUMNS = [
    "delivery_key", "date_key", "scheduled_time_key", "delivered_time_key", "vehicle_key", "driver_key",
    "route_key", "customer_key", "delivery_id", "trip_id", "tracking_number", "package_weight_kg", "distance_km",
    "fuel_consumed_liters", "delivery_time_minutes", "delay_minutes", "deliveries_per_hour",
    "fuel_efficiency_km_per_liter", "cost_per_delivery", "revenue_per_delivery", "is_on_time", "is_damaged",
    "has_signature", "delivery_status", "etl_batch_id", "etl_timestamp",
]


def _full_name() -> F.Column:
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))


# ---------------------------------------------------------------- calendar and clock


def dim_date(spark: SparkSession, start: dt.date, end: dt.date, holidays: DataFrame | None = None,
             fiscal_start_month: int = 1) -> DataFrame:
    """One row per day from ``start`` to ``end``.

    ``holidays`` (holiday_date, holiday_name) marks holidays, also those without a name; a date listed
    several times takes its smallest name.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    if holidays is not None:
        listed = holidays.groupBy(F.col("holiday_date").alias("full_date")).agg(
            F.min("holiday_name").alias("holiday_name"), F.lit(True).alias("is_holiday")
        )
        days = days.join(listed, "full_date", "left")
    else:
        days = days.withColumns({"holiday_name": F.lit(None).cast("string"), "is_holiday": F.lit(False)})
    d = F.col("full_date")
    shifted = F.add_months(d, -(fiscal_start_month - 1))
    return days.select(
        date_key(d).alias("date_key"),
        d,
        iso_weekday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        (iso_weekday(d) >= 6).alias("is_weekend"),
        F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"),
        "holiday_name",
        F.quarter(shifted).alias("fiscal_quarter"),
        F.year(shifted).alias("fiscal_year"),
    )


def calendar_of(spark: SparkSession, kept: DataFrame, holidays: DataFrame | None) -> DataFrame:
    """The calendar from the first to the last arrival date of the fact's rows; empty if there are none."""
    span = kept.agg(F.min("arrival_datetime").alias("first"), F.max("arrival_datetime").alias("last")).first()
    if span["first"] is None:
        return dim_date(spark, VALID_FROM_START, VALID_FROM_START, holidays).limit(0)
    return dim_date(spark, span["first"].date(), span["last"].date(), holidays)


def dim_time(spark: SparkSession) -> DataFrame:
    """1,440 minutes of the day keyed ``HHMM``: 6-hour periods, 12/24-hour text, business hours, shift."""
    m = spark.range(1440).select((F.col("id") / 60).cast("int").alias("hour"), (F.col("id") % 60).cast("int").alias("minute"))
    h = F.col("hour")
    return m.select(
        (h * 100 + F.col("minute")).cast("int").alias("time_key"),
        "hour",
        "minute",
        F.lit(0).alias("second"),
        F.when(h < 6, "Madrugada").when(h < 12, "Mañana").when(h < 18, "Tarde").otherwise("Noche").alias("time_of_day"),
        F.format_string("%02d:%02d", h, F.col("minute")).alias("hour_24"),
        F.format_string(
            "%02d:%02d %s", F.when(h % 12 == 0, 12).otherwise(h % 12), F.col("minute"), F.when(h < 12, "AM").otherwise("PM")
        ).alias("hour_12"),
        F.when(h < 12, "AM").otherwise("PM").alias("am_pm"),
        ((h >= 8) & (h < 18)).alias("is_business_hour"),
        F.when((h >= 6) & (h < 14), "Turno 1").when((h >= 14) & (h < 22), "Turno 2").otherwise("Turno 3").alias("shift"),
    )


# ---------------------------------------------------------------- vehicle


def vehicle_attributes(vehicles: DataFrame, maintenance: DataFrame, as_of: dt.date) -> DataFrame:
    """Vehicle columns plus age in months and latest maintenance on or before ``as_of``."""
    last = (
        maintenance.filter(F.col("maintenance_date") <= F.lit(as_of))
        .groupBy("vehicle_id")
        .agg(F.max("maintenance_date").alias("last_maintenance_date"))
    )
    return vehicles.join(last, "vehicle_id", "left").withColumn(
        "age_months", whole_months("acquisition_date", F.lit(as_of))
    )


def dim_vehicle(vehicles: DataFrame, maintenance: DataFrame, as_of: dt.date, keys: DataFrame | None = None) -> DataFrame:
    attrs = vehicle_attributes(vehicles, maintenance, as_of)
    key_map = assign_keys(keys, vehicles, "vehicle_id", "vehicle_key")
    return attrs.join(key_map, "vehicle_id").select(
        *[c for c in VEHICLE_DIM_COLUMNS if c not in {"valid_from", "valid_to", "is_current"}],
        F.lit(None).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def scd1_upsert(dim: DataFrame, vehicles: DataFrame, maintenance: DataFrame, as_of: dt.date) -> DataFrame:
    """Type 1 update: ids in ``vehicles`` take its attributes (recomputed for ``as_of``) and keep their key;
    new ids get the next keys; ids only in ``dim`` stay as they are."""
    updated = dim_vehicle(vehicles, maintenance, as_of, keys=dim.select("vehicle_id", "vehicle_key"))
    only_old = dim.join(vehicles.select("vehicle_id"), "vehicle_id", "left_anti")
    return updated.unionByName(only_old.select(*VEHICLE_DIM_COLUMNS))


# ---------------------------------------------------------------- driver


def _punctuality(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered deliveries and those no more than 30 minutes late, per driver and departure date."""
    done = (
        deliveries.filter(F.col("delivered_datetime").isNotNull())
        .select("delivery_id", "trip_id", "scheduled_datetime", "delivered_datetime")
        .join(trips.select("trip_id", "driver_id", F.to_date("departure_datetime").alias("departure_date")), "trip_id")
        .distinct()
    )
    return done.groupBy("driver_id", "departure_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~is_late()).alias("on_time")
    )


def _categories(punctuality: DataFrame, key: str) -> DataFrame:
    """Performance category per ``key`` from the share of deliveries on time."""
    alto, medio = DRIVER_CATEGORY_BOUNDS
    n, on_time = F.sum("n"), F.sum("on_time")
    # Compare on integers (on_time * 10 >= n * 9) so the thresholds are exact.
    category = F.when(on_time * 10 >= n * int(alto * 10), "Alto").when(on_time * 10 >= n * int(medio * 10), "Medio")
    return punctuality.groupBy(key).agg(category.otherwise("Bajo").alias("performance_category"))


def driver_categories(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per driver: share of delivered deliveries no more than 30 minutes late, as a category."""
    return _categories(_punctuality(trips, deliveries), "driver_id")


def dim_driver(drivers: DataFrame, trips: DataFrame, deliveries: DataFrame, as_of: dt.date,
               keys: DataFrame | None = None) -> DataFrame:
    key_map = assign_keys(keys, drivers, "driver_id", "driver_key")
    return (
        drivers.join(driver_categories(trips, deliveries), "driver_id", "left")
        .join(key_map, "driver_id")
        .withColumns(
            {
                "full_name": _full_name(),
                "experience_months": whole_months("hire_date", F.lit(as_of)),
                "valid_from": F.lit(VALID_FROM_START),
                "valid_to": F.lit(VALID_TO_OPEN),
                "is_current": F.lit(True),
            }
        )
        .select(*DRIVER_DIM_COLUMNS)
    )


def driver_base_versions(drivers: DataFrame) -> DataFrame:
    """First versions of every driver, valid over all time; keys by ascending driver_id."""
    key_map = assign_keys(None, drivers, "driver_id", "driver_key")
    return drivers.join(key_map, "driver_id").select(
        "driver_key", "driver_id", *DRIVER_TRACKED, "hire_date",
        _full_name().alias("full_name"),
        F.lit(VALID_FROM_START).alias("valid_from"),
        F.lit(VALID_TO_OPEN).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def merge_driver_changes(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Type 2 merge of driver changes into driver versions (internal columns kept)."""
    return scd2_merge(
        versions,
        changes,
        key="driver_key",
        natural="driver_id",
        tracked=DRIVER_TRACKED,
        change_id="change_id",
        effective="effective_date",
        derive={"full_name": _full_name()},
    )


def driver_scd2(drivers: DataFrame, changes: DataFrame) -> DataFrame:
    """Driver versions after applying the change feed, in the dimension's columns."""
    return merge_driver_changes(driver_base_versions(drivers), changes).select(*DRIVER_VERSION_COLUMNS)


def driver_performance_history(versions: DataFrame, trips: DataFrame, deliveries: DataFrame, as_of: dt.date) -> DataFrame:
    """Driver versions with the experience at the end of each version and the category of its own deliveries.

    Deliveries are summed per driver and departure date before they look up their version, so a busy
    driver adds at most one row a day to that join.
    """
    rated = point_in_time(_punctuality(trips, deliveries), versions, "driver_id", "departure_date", ["driver_key"])
    until = F.least(F.col("valid_to"), F.lit(as_of))
    return (
        versions.join(_categories(rated, "driver_key"), "driver_key", "left")
        .withColumn("experience_months", whole_months("hire_date", until))
        .select(*DRIVER_DIM_COLUMNS)
    )


def keep_version_keys(versions: DataFrame, existing: DataFrame) -> DataFrame:
    """Driver versions with the keys that ``existing`` has for them; versions new to it get the next keys."""
    member = F.struct("driver_id", "valid_from").alias("member")
    keys = assign_keys(existing.select(member, "driver_key"), versions.select(member), "member", "driver_key")
    return versions.drop("driver_key").select("*", member).join(keys, "member").drop("member")


# ---------------------------------------------------------------- route


def dim_route(routes: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    easy, medium = ROUTE_DIFFICULTY_HOURS
    hours = F.col("estimated_duration_hours")
    urban = F.trim(F.col("origin_city")) == F.trim(F.col("destination_city"))
    key_map = assign_keys(keys, routes, "route_id", "route_key")
    return routes.join(key_map, "route_id").select(
        *[c for c in ROUTE_DIM_COLUMNS if c not in {"difficulty_level", "route_type"}],
        F.when(hours < easy, "Fácil").when(hours < medium, "Medio").when(hours.isNotNull(), "Difícil")
        .alias("difficulty_level"),
        F.when(urban, "Urbana")
        .when(F.col("distance_km") >= ROUTE_INTERCITY_KM, "Interurbana")
        .when(F.col("distance_km").isNotNull(), "Rural")
        .alias("route_type"),
    )


# ---------------------------------------------------------------- customer


def customer_keys_of_names(names: DataFrame, column: str = "customer_name") -> DataFrame:
    """``(customer_name, name_key)`` for the distinct non-NULL names of ``names``."""
    distinct = names.select(column).filter(F.col(column).isNotNull()).distinct()
    return distinct.select(F.col(column).alias("customer_name"), name_key(column).alias("name_key"))


def _by_time_then_id(time: str, number: str) -> F.Column:
    """One number that orders rows by a time, then by an id: fixed width, so its minimum stays a hash aggregate."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col(time))
    return micros.cast("decimal(18,0)") * F.lit(Decimal(10**19)) + F.col(number).cast("decimal(19,0)")


def dim_customer(deliveries: DataFrame, trips: DataFrame, routes: DataFrame, accounts: DataFrame | None,
                 keys: DataFrame | None = None) -> DataFrame:
    """One member per customer name (blanks, Unicode composition and case ignored).

    Deliveries are first aggregated per stored spelling and city — the hash
    aggregate combines map-side, so a hot customer with a large share of
    deliveries never reaches one task as raw rows — then spellings fold into
    customers. ``keys`` is an earlier customer dimension, whose members keep
    their keys.
    """
    d = deliveries.filter(F.col("customer_name").isNotNull()).select(
        "delivery_id", "trip_id", "customer_name", "scheduled_datetime"
    )
    routed = d.join(trips.select("trip_id", "route_id"), "trip_id", "left").distinct().join(
        routes.select("route_id", "destination_city"), "route_id", "left"
    )
    per_city = routed.groupBy("customer_name", "destination_city").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("scheduled_datetime").alias("first_scheduled"),
        F.min(_by_time_then_id("scheduled_datetime", "delivery_id")).alias("first"),
    )
    city = F.when(F.col("destination_city").isNotNull(), F.struct("first", "destination_city"))
    per_spelling = per_city.groupBy("customer_name").agg(
        F.sum("n").alias("n"), F.min("first_scheduled").alias("first_scheduled"), F.min(city).alias("first_routed")
    )
    per_customer = per_spelling.withColumn("name_key", name_key("customer_name")).groupBy("name_key").agg(
        F.sum("n").alias("total"),
        F.min("first_scheduled").alias("first_scheduled"),
        F.min("first_routed").alias("first_routed"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("customer_name"))).alias("spelling"),
    )
    if accounts is not None:
        acc = accounts.filter(F.col("customer_type").isNotNull()).select("account_id", "customer_name", "customer_type")
        acc_keys = customer_keys_of_names(acc)
        types = (
            acc.join(acc_keys, "customer_name")
            .groupBy("name_key")
            .agg(F.min_by("customer_type", "account_id").alias("account_type"))
        )
        per_customer = per_customer.join(types, "name_key", "left")
    else:
        per_customer = per_customer.withColumn("account_type", F.lit(None).cast("string"))
    checkpoint_dir(deliveries.sparkSession)
    per_customer = per_customer.checkpoint()
    known = None if keys is None else keys.select(name_key("customer_name").alias("name_key"), "customer_key")
    ranked = per_customer.join(assign_keys(known, per_customer, "name_key", "customer_key"), "name_key")
    premium, regular = CUSTOMER_CATEGORY_DELIVERIES
    return ranked.select(
        "customer_key",
        F.col("customer_key").alias("customer_id"),
        F.col("spelling.customer_name").alias("customer_name"),
        F.coalesce(F.col("account_type"), F.lit(DEFAULT_CUSTOMER_TYPE)).alias("customer_type"),
        F.col("first_routed.destination_city").alias("city"),
        F.to_date("first_scheduled").alias("first_delivery_date"),
        F.col("total").cast("int").alias("total_deliveries"),
        F.when(F.col("total") >= premium, "Premium").when(F.col("total") >= regular, "Regular")
        .otherwise("Ocasional").alias("customer_category"),
    )


# ---------------------------------------------------------------- the complete fact


def kept_deliveries(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """The rows of the fact with their trips, stored once for the calendar, the median and the fact.

    Deliveries per trip are counted before the quality filter, over the
    extract (one row per delivery that joins its trip).
    """
    d = deliveries.select(
        "delivery_id", "trip_id", "package_weight_kg", "delivery_status", "customer_name", "delivered_datetime",
        "recipient_signature",
    )
    t = trips.select(
        "trip_id", "vehicle_id", "driver_id", "route_id", "departure_datetime", "arrival_datetime",
        F.col("fuel_consumed_liters").alias("trip_fuel"),
    )
    rows = join_by_rows(d, t, "trip_id").distinct()
    rows = rows.withColumn("n_in_trip", F.count(F.lit(1)).over(_by_trip()))
    checkpoint_dir(deliveries.sparkSession)
    return etl.derive_kpis(rows).filter(etl.quality_rule()).checkpoint()


def fact_full(
    kept: DataFrame,
    routes: DataFrame,
    vehicle_dim: DataFrame,
    driver_versions: DataFrame,
    route_dim: DataFrame,
    customer_dim: DataFrame,
    batch_id: int,
    run_time: dt.datetime,
) -> DataFrame:
    """The 26-column fact: the rows of :func:`kept_deliveries` with every column filled and real dimension keys.

    Customer names become keys through a table with one row per stored spelling.
    """
    median = median_of(kept, "minutes")
    r = routes.select("route_id", "distance_km", "estimated_duration_hours")
    members = customer_dim.select("customer_key", name_key("customer_name").alias("name_key"))
    spellings = customer_keys_of_names(kept).join(members, "name_key").select("customer_name", "customer_key")
    x = (
        kept.join(r, "route_id", "left")
        .join(vehicle_dim.select("vehicle_id", "vehicle_key"), "vehicle_id", "left")
        .join(route_dim.select("route_id", "route_key"), "route_id", "left")
        .join(spellings, "customer_name", "left")
        .withColumn("departure_date", F.to_date("departure_datetime"))
    )
    x = point_in_time(x, driver_versions, "driver_id", "departure_date", ["driver_key"])
    hours = round_half_even(F.col("minutes") / 60.0, 2)
    over = F.col("minutes") - F.lit(60.0) * F.col("estimated_duration_hours").cast("double")
    delay = F.when(over.isNotNull(), F.greatest(F.lit(0.0), over))
    return x.select(
        F.col("delivery_id").alias("delivery_key"),
        date_key("arrival_datetime").alias("date_key"),
        time_key("departure_datetime").alias("scheduled_time_key"),
        time_key("delivered_datetime").alias("delivered_time_key"),
        "vehicle_key",
        "driver_key",
        "route_key",
        "customer_key",
        "delivery_id",
        "trip_id",
        F.concat(F.lit("TRK-"), F.col("delivery_id").cast("string")).alias("tracking_number"),
        F.col("package_weight_kg").cast("decimal(10,2)").alias("package_weight_kg"),
        F.col("distance_km").cast("decimal(10,2)").alias("distance_km"),
        F.col("fuel").try_cast("decimal(10,2)").alias("fuel_consumed_liters"),
        F.rint(F.col("minutes")).try_cast("int").alias("delivery_time_minutes"),
        F.rint(delay).try_cast("int").alias("delay_minutes"),
        round_half_even(F.try_divide(F.col("n_in_trip").cast("double"), F.when(hours != 0, hours)), 2)
        .try_cast("decimal(5,2)").alias("deliveries_per_hour"),
        F.try_divide(F.col("distance_km"), F.col("trip_fuel")).try_cast("decimal(5,2)")
        .alias("fuel_efficiency_km_per_liter"),
        round_half_even(
            (F.col("fuel") * F.lit(etl.COST_PER_LITER) + F.lit(etl.COST_FIXED)) / F.col("n_in_trip").cast("double"), 2
        ).try_cast("decimal(10,2)").alias("cost_per_delivery"),
        F.col("revenue").try_cast("decimal(10,2)").alias("revenue_per_delivery"),
        (F.col("minutes") <= F.lit(median)).alias("is_on_time"),
        F.lit(None).cast("boolean").alias("is_damaged"),
        F.col("recipient_signature").alias("has_signature"),
        "delivery_status",
        F.lit(batch_id).cast("bigint").alias("etl_batch_id"),
        F.lit(run_time).cast("timestamp_ntz").alias("etl_timestamp"),
    )


def _by_trip() -> Window:
    return Window.partitionBy("trip_id")


# ---------------------------------------------------------------- views


def sales_view(star: dict[str, DataFrame]) -> DataFrame:
    """Date, customer, weight, status and revenue; government and untyped customers excluded."""
    return (
        star[FACT].join(star["dim_date"].select("date_key", "full_date"), "date_key")
        .join(star["dim_customer"].select("customer_key", "customer_name", "customer_type"), "customer_key")
        .filter(F.col("customer_type") != EXCLUDED_SALES_TYPE)
        .select("full_date", "customer_name", "customer_type", "package_weight_kg", "delivery_status",
                "revenue_per_delivery")
    )


def operations_view(star: dict[str, DataFrame]) -> DataFrame:
    """Per delivery: date, scheduled hour, plate, driver, route, customer, duration, delay, punctuality, fuel."""
    clock = star["dim_time"].select(F.col("time_key").alias("scheduled_time_key"), F.col("hour_24").alias("hora"))
    return (
        star[FACT].join(star["dim_date"].select("date_key", "full_date"), "date_key")
        .join(clock, "scheduled_time_key")
        .join(star["dim_vehicle"].select("vehicle_key", "license_plate"), "vehicle_key")
        .join(star["dim_driver"].select("driver_key", F.col("full_name").alias("conductor")), "driver_key")
        .join(star["dim_route"].select("route_key", "route_code"), "route_key")
        .join(star["dim_customer"].select("customer_key", "customer_name"), "customer_key")
        .select("full_date", "hora", "license_plate", "conductor", "route_code", "customer_name",
                "delivery_time_minutes", "delay_minutes", "is_on_time", "fuel_consumed_liters")
    )


# ---------------------------------------------------------------- constraint checks

PRIMARY_KEYS = [
    ("dim_date", "date_key"), ("dim_time", "time_key"), ("dim_vehicle", "vehicle_key"),
    ("dim_driver", "driver_key"), ("dim_route", "route_key"), ("dim_customer", "customer_key"),
    ("fact_deliveries", "delivery_key"),
]
NOT_NULLS = [
    ("fact_deliveries", "delivery_id"), ("fact_deliveries", "trip_id"), ("dim_date", "full_date"),
    ("dim_vehicle", "vehicle_id"), ("dim_driver", "driver_id"), ("dim_route", "route_id"),
]
FOREIGN_KEYS = [
    ("date_key", "dim_date", "date_key"), ("scheduled_time_key", "dim_time", "time_key"),
    ("delivered_time_key", "dim_time", "time_key"), ("vehicle_key", "dim_vehicle", "vehicle_key"),
    ("driver_key", "dim_driver", "driver_key"), ("route_key", "dim_route", "route_key"),
    ("customer_key", "dim_customer", "customer_key"),
]


def constraint_check(star: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, not-null and foreign-key violations of the star, one row per check.

    Each table yields a row per value and check, which are counted before they are shuffled; a dimension's
    keys meet the fact's values in the same count. The fact's own keys hardly repeat, so they are read and
    counted apart, in tasks of a bounded number of rows.
    """
    checks = [(t, "primary_key", c) for t, c in PRIMARY_KEYS] + [(t, "not_null", c) for t, c in NOT_NULLS]
    checks += [("fact_deliveries", "foreign_key", c) for c, _, _ in FOREIGN_KEYS]

    def value(check: int, key: Column, rows: int) -> Column:
        return F.struct(F.lit(check).alias("check"), key.cast("bigint").alias("key"), F.lit(rows).alias("rows"))

    found: dict[str, list[Column]] = {t: [] for t, _, _ in checks}
    for n, (table, check, column) in enumerate(checks):
        key = F.col(column)
        found[table].append(value(n, F.when(key.isNotNull(), 0) if check == "not_null" else key, 1))
    for column, dim, key in FOREIGN_KEYS:
        found[dim].append(value(checks.index(("fact_deliveries", "foreign_key", column)), F.col(key), 0))
    fact_key = found[FACT].pop(0)
    values = reduce(DataFrame.unionByName, [star[t].select(F.inline(F.array(*own))) for t, own in found.items()])
    fact_keys = star[FACT].select(F.inline(F.array(fact_key))).repartition(task_count(star[FACT]), "check", "key")
    counts = reduce(DataFrame.unionByName, [
        v.groupBy("check", "key").agg(F.sum("rows").alias("rows"), F.min("rows").alias("least")) for v in (values, fact_keys)
    ])
    names = values.sparkSession.createDataFrame(
        [(n, *c) for n, c in enumerate(checks)], "check int, table_name string, check_name string, column_name string"
    )

    def is_check(name: str) -> Column:
        return F.col("check").isin([n for n, c in enumerate(checks) if c[1] == name])

    broken = (
        F.when(is_check("not_null"), F.col("key").isNull())
        .when(is_check("primary_key"), F.col("key").isNull() | (F.col("rows") > 1))
        .otherwise(F.col("key").isNotNull() & (F.col("least") > 0))
    )
    # Summed up per check before the names are joined: all keys of a check would otherwise meet in one task.
    violations = counts.groupBy("check").agg(F.sum(F.when(broken, F.col("rows"))).alias("violations"))
    return names.join(violations, "check", "left").select(
        "table_name", "check_name", "column_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    ).withColumn("passed", F.col("violations") == 0)


# ---------------------------------------------------------------- the whole star


def build_dimensions(
    spark: SparkSession, tables, as_of: dt.date, database: str, root: str, previous: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Write the clock, vehicle, driver, route and customer dimensions to ``database``; return them as written.

    Members that the ``previous`` star has keep their keys there, new ones get the next keys. Each build
    belongs in a database of its own, so readers of the previous one are not disturbed. The dimensions do
    not depend on each other and are written at the same time.
    """
    create_warehouse(spark, database, root)
    old = previous or {}

    def driver() -> DataFrame:
        versions = driver_scd2(tables.drivers, tables.driver_changes)
        if previous:
            versions = keep_version_keys(versions, old["dim_driver"])
        return driver_performance_history(versions.checkpoint(), tables.trips, tables.deliveries, as_of)

    builders = {
        "dim_time": lambda: dim_time(spark),
        "dim_vehicle": lambda: dim_vehicle(tables.vehicles, tables.vehicle_maintenance, as_of, _keys(old, "vehicle")),
        "dim_driver": driver,
        "dim_route": lambda: dim_route(tables.routes, _keys(old, "route")),
        "dim_customer": lambda: dim_customer(
            tables.deliveries, tables.trips, tables.routes, tables.customer_accounts, old.get("dim_customer")
        ),
    }
    checkpoint_dir(spark)
    with ThreadPoolExecutor(len(builders)) as pool:
        written = pool.map(lambda item: write_table(spark, database, item[0], item[1]()), builders.items())
        return dict(zip(builders, written))


def _keys(star: dict[str, DataFrame], member: str) -> DataFrame | None:
    dim = star.get(f"dim_{member}")
    return None if dim is None else dim.select(f"{member}_id", f"{member}_key")


def build_star(
    spark: SparkSession,
    tables,
    as_of: dt.date,
    batch_id: int,
    run_time: dt.datetime,
    database: str,
    root: str,
    previous: dict[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Write the six dimensions, then return them with the fact that points at them.

    The fact is not written yet: :func:`write_table` does that. ``dim_driver`` holds the driver versions
    of the change feed; ``dim_date`` spans the fact's first to last date. The fact's rows are prepared
    while the dimensions are written.
    """
    checkpoint_dir(spark)
    with ThreadPoolExecutor(1) as pool:
        prepared = pool.submit(kept_deliveries, tables.deliveries, tables.trips)
        star = build_dimensions(spark, tables, as_of, database, root, previous)
        kept = prepared.result()
    star["dim_date"] = write_table(spark, database, "dim_date", calendar_of(spark, kept, tables.holidays))
    star[FACT] = fact_full(
        kept, tables.routes, star["dim_vehicle"], star["dim_driver"], star["dim_route"], star["dim_customer"],
        batch_id, run_time,
    )
    return star


FACT = "fact_deliveries"
STAR_ORDER = ["dim_date", "dim_time", "dim_vehicle", "dim_driver", "dim_route", "dim_customer", FACT]


def write_table(spark: SparkSession, database: str, name: str, rows: DataFrame) -> DataFrame:
    """Replace the rows of a typed warehouse table; return the table."""
    table = f"{database}.{name}"
    rows.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    return spark.table(table)


def row_counts(star: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` of each table of the star."""
    counts = [
        star[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in STAR_ORDER
    ]
    return reduce(DataFrame.unionByName, counts)


def refreshed_members(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Every dimension member after a refresh with its key before and now, one row each.

    A driver stands with the key of the first version. A customer is the same member under another spelling.
    """
    parts = []
    for member in ("vehicle", "driver", "route", "customer"):
        name, key = f"dim_{member}", f"{member}_key"
        same = name_key("customer_name") if member == "customer" else F.col(f"{member}_id")
        shown = F.col("customer_name" if member == "customer" else f"{member}_id").cast("string")
        old, new = before[name], after[name]
        if member == "driver":
            old, new = (d.filter(F.col("valid_from") == F.lit(VALID_FROM_START)) for d in (old, new))
        old = old.select(same.alias("same"), F.col(key).alias("key_before"))
        new = new.select(same.alias("same"), shown.alias("member"), F.col(key).alias("key_after"))
        parts.append(new.join(old, "same", "left").select(
            F.lit(name).alias("dimension"), "member", "key_before", "key_after", F.col("key_before").isNull().alias("is_new")
        ))
    return reduce(DataFrame.unionByName, parts)


def require_known_keys(star: dict[str, DataFrame]) -> None:
    """Raise if a key of the fact has no row in its dimension."""
    broken = constraint_check(star).filter((F.col("check_name") == "foreign_key") & ~F.col("passed")).collect()
    if broken:
        raise ValueError(f"fact keys without a dimension row: {[(r['column_name'], r['violations']) for r in broken]}")


def read_star(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    return {name: spark.table(f"{database}.{name}") for name in STAR_ORDER}


# ---------------------------------------------------------------- warehouse setup and publication

WAREHOUSE_DDL = {
    "dim_date": "date_key INT NOT NULL, full_date DATE NOT NULL, day_of_week INT, day_name STRING, "
    "day_of_month INT, day_of_year INT, week_of_year INT, month_num INT, month_name STRING, quarter INT, "
    "year INT, is_weekend BOOLEAN, is_holiday BOOLEAN DEFAULT false, holiday_name STRING, fiscal_quarter INT, "
    "fiscal_year INT",
    "dim_time": "time_key INT NOT NULL, hour INT, minute INT, second INT, time_of_day STRING, hour_24 STRING, "
    "hour_12 STRING, am_pm STRING, is_business_hour BOOLEAN, shift STRING",
    "dim_vehicle": "vehicle_key BIGINT NOT NULL, vehicle_id BIGINT NOT NULL, license_plate STRING, "
    "vehicle_type STRING, capacity_kg DECIMAL(10,2), fuel_type STRING, acquisition_date DATE, age_months INT, "
    "status STRING, last_maintenance_date DATE, valid_from DATE, valid_to DATE, is_current BOOLEAN DEFAULT true",
    "dim_driver": "driver_key BIGINT NOT NULL, driver_id BIGINT NOT NULL, employee_code STRING, full_name STRING, "
    "license_number STRING, license_expiry DATE, phone STRING, hire_date DATE, experience_months INT, "
    "status STRING, performance_category STRING, valid_from DATE, valid_to DATE, is_current BOOLEAN DEFAULT true",
    "dim_route": "route_key BIGINT NOT NULL, route_id BIGINT NOT NULL, route_code STRING, origin_city STRING, "
    "destination_city STRING, distance_km DECIMAL(10,2), estimated_duration_hours DECIMAL(5,2), "
    "toll_cost DECIMAL(10,2), difficulty_level STRING, route_type STRING",
    "dim_customer": "customer_key BIGINT NOT NULL, customer_id BIGINT, customer_name STRING, customer_type STRING, "
    "city STRING, first_delivery_date DATE, total_deliveries INT DEFAULT 0, customer_category STRING",
    "fact_deliveries": "delivery_key BIGINT NOT NULL, date_key INT, scheduled_time_key INT, delivered_time_key INT, "
    "vehicle_key BIGINT, driver_key BIGINT, route_key BIGINT, customer_key BIGINT, delivery_id BIGINT NOT NULL, "
    "trip_id BIGINT NOT NULL, tracking_number STRING, package_weight_kg DECIMAL(10,2), distance_km DECIMAL(10,2), "
    "fuel_consumed_liters DECIMAL(10,2), delivery_time_minutes INT, delay_minutes INT, "
    "deliveries_per_hour DECIMAL(5,2), fuel_efficiency_km_per_liter DECIMAL(5,2), cost_per_delivery DECIMAL(10,2), "
    "revenue_per_delivery DECIMAL(10,2), is_on_time BOOLEAN, is_damaged BOOLEAN DEFAULT false, "
    "has_signature BOOLEAN, delivery_status STRING, etl_batch_id BIGINT, "
    "etl_timestamp TIMESTAMP_NTZ DEFAULT localtimestamp()",
    "staging_daily_load": "raw_data VARIANT, load_timestamp TIMESTAMP_NTZ DEFAULT localtimestamp()",
    "control_daily_aggregates": "batch_id BIGINT, extraction_date TIMESTAMP_NTZ DEFAULT localtimestamp(), "
    "total_deliveries BIGINT, total_revenue DECIMAL(38,2), total_fuel_liters DECIMAL(38,2), "
    "delayed_deliveries_count BIGINT",
}

PARTITIONED_BY = {"fact_deliveries": "etl_batch_id"}


def create_warehouse(spark: SparkSession, database: str, root: str, tables: tuple[str, ...] = tuple(WAREHOUSE_DDL)) -> DataFrame:
    """Create the warehouse database and its typed, empty tables (with column defaults), or some of them.

    Returns ``(table_name, columns)`` as the catalog reports them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    for name in tables:
        ddl = WAREHOUSE_DDL[name]
        part = f" PARTITIONED BY ({PARTITIONED_BY[name]})" if name in PARTITIONED_BY else ""
        fmt = "parquet"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING {fmt}{part} LOCATION '{root}/{name}'"
        )
    rows = [(n, len(spark.table(f"{database}.{n}").columns)) for n in tables]
    return spark.createDataFrame(rows, "table_name string, columns int")


ROLES = ["SALES_ANALYST", "OPERATIONS_ANALYST"]


def publish_role_datasets(
    spark: SparkSession, views: dict[str, DataFrame], database: str, root: str, version: str
) -> DataFrame:
    """Write each audience's view as its own dataset and switch the audience's table to it.

    Each publication writes a new folder; the catalog table of the role is then
    pointed at it in one metadata operation, so readers see the old or the new
    dataset, never a partial one. Only the view's columns are written.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    out = []
    for role in ROLES:
        table = f"{database}.{role.lower()}"
        folder = f"{root}/{role.lower()}/v={version}"
        views[role].write.mode("errorifexists").parquet(folder)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.sql(f"REFRESH TABLE {table}")
        out.append(spark.table(table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(role).alias("role"), "rows"))
    return out[0].unionByName(out[1])


# Reference SQL for DuckDB over the same tables (keys numbered by ascending natural id, as assign_keys does).
DIM_ROUTE_SQL = """
SELECT row_number() OVER (ORDER BY route_id)::BIGINT AS route_key, route_id, route_code, origin_city,
       destination_city, distance_km, estimated_duration_hours, toll_cost,
       CASE WHEN estimated_duration_hours < 6 THEN 'Fácil' WHEN estimated_duration_hours < 12 THEN 'Medio'
            WHEN estimated_duration_hours IS NOT NULL THEN 'Difícil' END AS difficulty_level,
       CASE WHEN trim(origin_city) = trim(destination_city) THEN 'Urbana'
            WHEN distance_km >= 200 THEN 'Interurbana' WHEN distance_km IS NOT NULL THEN 'Rural' END AS route_type
FROM routes
"""

DIM_VEHICLE_SQL = """
WITH a AS (SELECT max(departure_datetime)::DATE + 1 AS d FROM trips),
m AS (SELECT vehicle_id, max(maintenance_date) AS last_maintenance_date
      FROM vehicle_maintenance, a WHERE maintenance_date <= a.d GROUP BY vehicle_id),
v AS (SELECT v.*, a.d, (year(a.d) - year(v.acquisition_date)) * 12 + month(a.d) - month(v.acquisition_date) AS m0
      FROM vehicles v, a)
SELECT row_number() OVER (ORDER BY v.vehicle_id)::BIGINT AS vehicle_key, v.vehicle_id, license_plate, vehicle_type,
       capacity_kg, fuel_type, acquisition_date,
       greatest(0, m0 - CASE WHEN acquisition_date + to_months(m0) > d THEN 1 ELSE 0 END)::INT AS age_months,
       status, m.last_maintenance_date, NULL::DATE AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM v LEFT JOIN m ON v.vehicle_id = m.vehicle_id
"""

DIM_DRIVER_SQL = """
WITH a AS (SELECT max(departure_datetime)::DATE + 1 AS d FROM trips),
dd AS (SELECT DISTINCT delivery_id, trip_id, scheduled_datetime, delivered_datetime FROM deliveries
       WHERE delivered_datetime IS NOT NULL),
p AS (SELECT t.driver_id, count(*) AS n,
             count(*) FILTER (WHERE NOT (dd.delivered_datetime > dd.scheduled_datetime + INTERVAL 30 MINUTE)) AS ok
      FROM dd JOIN trips t ON dd.trip_id = t.trip_id GROUP BY t.driver_id),
v AS (SELECT dr.*, a.d, (year(a.d) - year(hire_date)) * 12 + month(a.d) - month(hire_date) AS m0 FROM drivers dr, a)
SELECT row_number() OVER (ORDER BY v.driver_id)::BIGINT AS driver_key, v.driver_id, employee_code,
       first_name || ' ' || last_name AS full_name, license_number, license_expiry, phone, hire_date,
       greatest(0, m0 - CASE WHEN hire_date + to_months(m0) > d THEN 1 ELSE 0 END)::INT AS experience_months, status,
       CASE WHEN p.n IS NULL THEN NULL WHEN p.ok * 10 >= p.n * 9 THEN 'Alto' WHEN p.ok * 10 >= p.n * 7 THEN 'Medio'
            ELSE 'Bajo' END AS performance_category,
       DATE '1900-01-01' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
FROM v LEFT JOIN p ON v.driver_id = p.driver_id
"""

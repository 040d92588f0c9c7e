"""Explicit schemas of the operational, telemetry and change-feed tables.

Reading with a declared schema makes every job independent of what a file
happens to carry, and lets streaming sources start without inference. The
schemas are kept as DDL text and parsed on use, since parsing needs a session.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

POINT = "struct<lat:double,lon:double>"

VEHICLES = (
    "vehicle_id bigint, license_plate string, vehicle_type string, capacity_kg decimal(10,2), "
    "fuel_type string, acquisition_date date, status string"
)

DRIVERS = (
    "driver_id bigint, employee_code string, first_name string, last_name string, "
    "license_number string, license_expiry date, phone string, hire_date date, status string"
)

ROUTES = (
    "route_id bigint, route_code string, origin_city string, destination_city string, "
    "distance_km decimal(10,2), estimated_duration_hours decimal(5,2), toll_cost decimal(10,2)"
)

ROUTE_WAYPOINTS = (f"route_id bigint, waypoints array<{POINT}>")

CUSTOMER_ACCOUNTS = (
    "account_id bigint, customer_name string, customer_type string, city string, created_date date"
)

TRIPS = (
    "trip_id bigint, vehicle_id bigint, driver_id bigint, route_id bigint, "
    "departure_datetime timestamp_ntz, arrival_datetime timestamp_ntz, "
    "fuel_consumed_liters decimal(10,2), total_weight_kg decimal(10,2), status string"
)

DELIVERIES = (
    "delivery_id bigint, trip_id bigint, tracking_number string, customer_name string, "
    "delivery_address string, package_weight_kg decimal(10,2), scheduled_datetime timestamp_ntz, "
    "delivered_datetime timestamp_ntz, delivery_status string, recipient_signature boolean"
)

VEHICLE_MAINTENANCE = (
    "maintenance_id bigint, vehicle_id bigint, maintenance_date date, maintenance_type string, "
    "description string, cost decimal(12,2), next_maintenance_date date, performed_by string"
)

VEHICLE_PINGS = (
    f"event_id bigint, ts timestamp, vehicle_id bigint, driver_id bigint, route_id bigint, "
    f"current_location {POINT}, destination {POINT}, current_speed_kmh double"
)

DELIVERY_UPDATES = (
    "update_id bigint, ts timestamp, delivery_id bigint, tracking_number string, status string, "
    "delivered_datetime timestamp_ntz"
)

VERIFY_REQUESTS = (
    "request_id bigint, ts timestamp, delivery_id bigint, tracking_number string"
)

DRIVER_CHANGES = (
    "change_id bigint, driver_id bigint, effective_date date, employee_code string, "
    "first_name string, last_name string, license_number string, license_expiry date, "
    "phone string, status string"
)

HOLIDAYS = "holiday_date date, holiday_name string"

DDL: dict[str, str] = {
    "vehicles": VEHICLES,
    "drivers": DRIVERS,
    "routes": ROUTES,
    "route_waypoints": ROUTE_WAYPOINTS,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "trips": TRIPS,
    "deliveries": DELIVERIES,
    "vehicle_maintenance": VEHICLE_MAINTENANCE,
    "vehicle_pings": VEHICLE_PINGS,
    "delivery_updates": DELIVERY_UPDATES,
    "verify_requests": VERIFY_REQUESTS,
    "driver_changes": DRIVER_CHANGES,
    "holidays": HOLIDAYS,
}

# The six tables of the operational database, parents before children.
OPERATIONAL_TABLES = ["vehicles", "drivers", "routes", "trips", "deliveries", "vehicle_maintenance"]


def schema(name: str) -> StructType:
    """The declared schema of table ``name``."""
    return StructType.fromDDL(DDL[name])


SCHEMAS = DDL

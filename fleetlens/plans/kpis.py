"""Business KPIs over the star and the operational tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.expressions import decimal_ratio, ratio_rounded
from fleetlens.plans import etl, reports, warehouse
from fleetlens.sources.tables import one_per_key


def daily_delivery_kpis(fact: DataFrame) -> DataFrame:
    """Per arrival day: volume, punctuality, revenue, cost, fuel and mean duration."""
    return (
        fact.groupBy("date_key")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("is_on_time")).cast("bigint").alias("on_time"),
            F.count_if(~F.col("is_on_time")).cast("bigint").alias("late"),
            F.sum("revenue_per_delivery").cast("decimal(20,2)").alias("total_revenue"),
            F.sum("cost_per_delivery").cast("decimal(20,2)").alias("total_cost"),
            F.sum("fuel_consumed_liters").cast("decimal(20,2)").alias("total_fuel_liters"),
            F.avg("delivery_time_minutes").cast("double").alias("avg_delivery_minutes"),
        )
        .orderBy("date_key")
    )


def route_delay_summary(fact: DataFrame, route_dim: DataFrame) -> DataFrame:
    """Per route: deliveries, delayed deliveries and delay against the planned duration."""
    per = fact.groupBy("route_key").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("delay_minutes") > 0).cast("bigint").alias("delayed"),
        F.avg("delay_minutes").cast("double").alias("avg_delay_minutes"),
        F.max("delay_minutes").cast("int").alias("max_delay_minutes"),
    )
    return (
        per.join(route_dim.select("route_key", "route_code", "difficulty_level", "route_type"), "route_key")
        .select("route_code", "difficulty_level", "route_type", "deliveries", "delayed", "avg_delay_minutes",
                "max_delay_minutes")
        .orderBy(F.desc_nulls_last("avg_delay_minutes"), "route_code")
    )


def driver_scorecard(
    drivers: DataFrame, trips: DataFrame, deliveries: DataFrame, routes: DataFrame, as_of: dt.date
) -> DataFrame:
    """One line per driver: category, completed trips, litres per km and deliveries per trip."""
    dims = warehouse.dim_driver(drivers, trips, deliveries, as_of).select(
        "driver_id", "full_name", "status", "performance_category"
    )
    completed = trips.filter(F.col("status") == "completed")
    done = completed.groupBy("driver_id").agg(F.count(F.lit(1)).alias("completed_trips"))
    fuel = (
        completed.select("driver_id", "route_id", "fuel_consumed_liters")
        .join(routes.select("route_id", "distance_km"), "route_id")
        .groupBy("driver_id")
        .agg(F.sum("fuel_consumed_liters").alias("fuel"), F.sum("distance_km").alias("km"))
        .select("driver_id", F.round(decimal_ratio(F.col("fuel"), F.col("km")), 4).cast("double").alias("liters_per_km"))
    )
    per_trip = reports.deliveries_per_trip_by_driver(trips, deliveries).select(
        "driver_id",
        ratio_rounded(F.col("deliveries"), F.col("trips_with_deliveries"), 2).alias("avg_deliveries_per_trip"),
    )
    return (
        dims.join(done, "driver_id", "left")
        .join(fuel, "driver_id", "left")
        .join(per_trip, "driver_id", "left")
        .select(
            "driver_id",
            "full_name",
            "status",
            "performance_category",
            F.coalesce(F.col("completed_trips"), F.lit(0)).cast("bigint").alias("completed_trips"),
            "liters_per_km",
            "avg_deliveries_per_trip",
        )
        .orderBy("driver_id")
    )


# Longest trip that counts as on time in the monthly trend, minutes.
ON_TIME_LIMIT_MINUTES = 360


def route_profitability(routes: DataFrame, trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What each route earns after fuel and tolls on its completed trips, best route first.

    Trips and deliveries are summed per route on their own, so a trip's fuel and toll count once.
    """
    completed = trips.filter(F.col("status") == "completed").select("trip_id", "route_id", "fuel_consumed_liters")
    driven = completed.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("fuel_consumed_liters"), F.lit(0)).alias("liters")
    )
    kg = F.col("package_weight_kg")
    earned = (
        deliveries.filter((kg > 0) & (kg < etl.MAX_PACKAGE_KG)).select("delivery_id", "trip_id", "package_weight_kg")
        .join(completed.select("trip_id", "route_id"), "trip_id").distinct()
        .groupBy("route_id").agg(F.count(F.lit(1)).alias("deliveries"), F.sum("package_weight_kg").alias("kg"))
    )
    money = "decimal(20,2)"
    sums = routes.join(driven, "route_id").join(earned, "route_id", "left").fillna(0, ["deliveries", "kg"]).select(
        "route_id", "route_code", "origin_city", "destination_city", "trips", "deliveries", "distance_km",
        (F.col("deliveries") * int(etl.REVENUE_BASE) + F.col("kg") * int(etl.REVENUE_PER_KG)).cast(money).alias("revenue"),
        (F.col("liters") * int(etl.COST_PER_LITER)).cast(money).alias("fuel_cost"),
        (F.col("toll_cost") * F.col("trips")).cast(money).alias("toll_cost"),
    )
    profit = (F.col("revenue") - F.col("fuel_cost") - F.col("toll_cost")).cast(money)
    per_km = F.try_divide(F.col("profit").cast("double"), (F.col("distance_km") * F.col("trips")).cast("double"))
    return sums.withColumn("profit", profit).withColumn("profit_per_km", per_km).drop("distance_km").orderBy(
        F.desc("profit"), "route_id"
    )


def customer_segment_margin(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Revenue, cost and margin per customer type and category, best margin first.

    The fact is summed per customer first; deliveries without a customer form a segment of their own.
    """
    per_customer = fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue_per_delivery").alias("earned"), F.sum("cost_per_delivery").alias("spent")
    )
    segments = per_customer.join(
        customer_dim.select("customer_key", "customer_type", "customer_category"), "customer_key", "left"
    ).groupBy("customer_type", "customer_category").agg(
        F.count("customer_key").alias("customers"),
        F.sum("n").alias("deliveries"),
        F.coalesce(F.sum("earned"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("double").alias("cost"),
    )
    margin = (F.col("revenue") - F.col("cost")) / F.col("deliveries")
    return segments.withColumn("margin_per_delivery", margin).orderBy(
        F.desc("margin_per_delivery"), "customer_type", "customer_category"
    )


def on_time_trend(kept: DataFrame, limit_minutes: float = ON_TIME_LIMIT_MINUTES) -> DataFrame:
    """Monthly share of deliveries whose trip took at most ``limit_minutes``, with the change to the month before.

    The limit is fixed, unlike the median that flags a load's rows, so months can be compared.
    """
    ok = F.col("minutes") <= limit_minutes
    months = kept.groupBy(F.trunc("arrival_datetime", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(ok).alias("on_time"), F.count_if(~ok).alias("late")
    ).withColumn("on_time_share", F.col("on_time") / F.col("deliveries"))
    w = Window.orderBy("month")  # one row per month
    follows = F.lag("month").over(w) == F.add_months("month", -1)
    change = F.when(follows, F.col("on_time_share") - F.lag("on_time_share").over(w))
    return months.withColumn("change", change).orderBy("month")


def _delivered(deliveries: DataFrame) -> DataFrame:
    return one_per_key(deliveries, "delivery_id", "scheduled_datetime", "delivered_datetime")


def shift_workload(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Departures, completed and late deliveries per hour of the day with its shift, all 24 hours."""
    departures = trips.groupBy(F.hour("departure_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("departures"))
    done = _delivered(deliveries).groupBy(F.hour("delivered_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("completed"), F.count_if(reports.is_late()).alias("late")
    )
    hours = warehouse.dim_time(trips.sparkSession).filter(F.col("minute") == 0)
    figures = ["departures", "completed", "late"]
    return hours.join(departures, "hour", "left").join(done, "hour", "left").fillna(0, figures).select(
        "time_key", "hour_24", "hour_12", "am_pm", "time_of_day", "shift", "is_business_hour", *figures
    ).orderBy("time_key")


def holiday_impact(spark: SparkSession, deliveries: DataFrame, holidays: DataFrame) -> DataFrame:
    """Delivery volume and punctuality on holidays, weekends and working days, by scheduled date."""
    per_day = _delivered(deliveries).groupBy(F.to_date("scheduled_datetime").alias("full_date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("delivered_datetime").alias("completed"),
        F.count_if(reports.is_late()).alias("late"),
    )
    span = deliveries.agg(F.min("scheduled_datetime").alias("first"), F.max("scheduled_datetime").alias("last")).first()
    if span["first"] is None:
        days = warehouse.dim_date(spark, warehouse.VALID_FROM_START, warehouse.VALID_FROM_START).limit(0)
    else:
        days = warehouse.dim_date(spark, span["first"].date(), span["last"].date(), holidays)
    kind = F.when(F.col("is_holiday"), "holiday").when(F.col("is_weekend"), "weekend").otherwise("workday")
    sums = days.join(per_day, "full_date", "left").groupBy(kind.alias("day_type")).agg(
        F.count(F.lit(1)).alias("days"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("deliveries", "completed", "late")],
    )
    return sums.select(
        "day_type", "days", "deliveries", (F.col("deliveries") / F.col("days")).alias("deliveries_per_day"),
        "completed", "late", F.try_divide("late", "completed").alias("late_share"),
    )


# Reference SQL for DuckDB over the same tables, each delivery looked at on its own.
ROUTE_PROFITABILITY_SQL = """
WITH done AS (SELECT * FROM trips WHERE status = 'completed'),
parcels AS (SELECT DISTINCT delivery_id, trip_id, package_weight_kg AS kg FROM deliveries),
lines AS (
    SELECT route_id, 0 AS trips, 1 AS deliveries, 20000 + 500 * kg AS revenue, 0 AS liters
    FROM parcels JOIN done USING (trip_id) WHERE kg > 0 AND kg < 10000
    UNION ALL SELECT route_id, 1, 0, 0, coalesce(fuel_consumed_liters, 0) FROM done
),
sums AS (
    SELECT route_id, sum(trips)::BIGINT AS trips, sum(deliveries)::BIGINT AS deliveries, sum(revenue) AS revenue,
           5000 * sum(liters) AS fuel_cost FROM lines GROUP BY route_id
)
SELECT route_id, route_code, origin_city, destination_city, trips, deliveries, revenue, fuel_cost,
       toll_cost * trips AS toll_cost, revenue - fuel_cost - toll_cost * trips AS profit,
       (revenue - fuel_cost - toll_cost * trips)::DOUBLE / nullif(distance_km * trips, 0)::DOUBLE AS profit_per_km
FROM routes JOIN sums USING (route_id) ORDER BY profit DESC, route_id
"""

HOLIDAY_IMPACT_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, scheduled_datetime AS due, delivered_datetime AS done FROM deliveries),
days AS (SELECT unnest(generate_series(min(due)::DATE, max(due)::DATE, INTERVAL 1 DAY))::DATE AS day FROM d),
kinds AS (
    SELECT day, CASE WHEN day IN (SELECT holiday_date FROM holidays) THEN 'holiday'
                     WHEN isodow(day) > 5 THEN 'weekend' ELSE 'workday' END AS day_type FROM days
)
SELECT day_type, count(DISTINCT day) AS days, count(delivery_id) AS deliveries,
       count(delivery_id) / count(DISTINCT day) AS deliveries_per_day, count(done) AS completed,
       count(*) FILTER (WHERE done > due + INTERVAL 30 MINUTE) AS late,
       count(*) FILTER (WHERE done > due + INTERVAL 30 MINUTE) / nullif(count(done), 0) AS late_share
FROM kinds LEFT JOIN d ON due::DATE = day GROUP BY day_type
"""

SHIFT_WORKLOAD_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, scheduled_datetime AS due, delivered_datetime AS done FROM deliveries),
h AS (SELECT unnest(range(24)) AS h)
SELECT (h * 100)::INT AS time_key, format('{:02d}:00', h) AS hour_24,
       strftime(TIMESTAMP '2024-01-01' + to_hours(h::INT), '%I:%M %p') AS hour_12,
       CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS am_pm,
       (['Madrugada', 'Mañana', 'Tarde', 'Noche'])[h // 6 + 1] AS time_of_day,
       'Turno ' || ((h + 18) % 24 // 8 + 1) AS shift, h BETWEEN 8 AND 17 AS is_business_hour,
       (SELECT count(*) FROM trips WHERE hour(departure_datetime) = h) AS departures,
       (SELECT count(*) FROM d WHERE hour(done) = h) AS completed,
       (SELECT count(*) FROM d WHERE hour(done) = h AND done > due + INTERVAL 30 MINUTE) AS late
FROM h ORDER BY time_key
"""

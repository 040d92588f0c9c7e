import pytest
from pyspark.sql import functions as F

from fleetlens.operators import task_size
from fleetlens.plans import etl, warehouse


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(task_size, "ROWS_PER_TASK", 50)


def test_extract_bounds_the_rows_of_a_task(spark, small_tasks):
    n = F.col("id")
    deliveries = spark.range(2000).select(
        n.alias("delivery_id"), (n % 500).alias("trip_id"), F.lit(1).alias("package_weight_kg"),
        F.lit("delivered").alias("delivery_status"), F.lit("street").alias("delivery_address"),
    )
    trips = spark.range(500).select(
        n.alias("trip_id"), *[F.lit(1).alias(c) for c in ("vehicle_id", "driver_id", "route_id")],
        *[F.lit("2024-01-01").cast("timestamp_ntz").alias(c) for c in ("departure_datetime", "arrival_datetime")], F.lit("completed").alias("status"),
    )
    rows = etl.extract(deliveries.union(deliveries.limit(7)), trips)
    per_task = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 2000 and len(per_task) > 30 and max(per_task) < 200


def test_constraint_check_counts_fact_keys_in_bounded_tasks(spark, small_tasks):
    dims = {"dim_date": "full_date", "dim_time": "hour", "dim_vehicle": "vehicle_id", "dim_driver": "driver_id", "dim_route": "route_id", "dim_customer": "customer_id"}
    star = {t: spark.range(5).select(F.col("id").alias(t[4:] + "_key"), F.col("id").alias(c)) for t, c in dims.items()}
    key = F.when(F.col("id") < 997, F.col("id")).when(F.col("id") < 999, 3)
    star[warehouse.FACT] = spark.range(1000).select(
        key.alias("delivery_key"), F.col("id").alias("delivery_id"), F.col("id").alias("trip_id"),
        *[(F.col("id") % 5).alias(c) for c, _, _ in warehouse.FOREIGN_KEYS if c != "route_key"], (F.col("id") % 6).alias("route_key"),
    )
    checks = warehouse.constraint_check(star)
    broken = {(r["check_name"], r["column_name"]): r["violations"] for r in checks.collect() if not r["passed"]}
    assert broken == {("primary_key", "delivery_key"): 4, ("foreign_key", "route_key"): 166}
    assert "hashpartitioning(check" in (plan := checks._jdf.queryExecution().executedPlan().toString()) and ", 20), REPARTITION_BY_NUM" in plan

"""The delivery ETL: extract, derive KPIs, filter, load the fact, its dimensions and control totals.

Order matters and follows the legacy pipeline: deliveries per trip are
counted before the quality filter, the on-time median and the dimensions come
after it.

Scale notes
-----------
* Deliveries may repeat a row exactly; the extract removes repeats after the
  join with trips, on the narrow projection the fact needs. The join leaves
  rows clustered by ``trip_id``, which is part of that projection, so the
  de-duplication adds no shuffle.
* The on-time flag compares with the exact median of the kept rows. The
  median is computed from a count per distinct duration (see
  :mod:`fleetlens.operators.median`), so no single task ever sees all rows.
* The fact table is partitioned by ``etl_batch_id`` and written with dynamic
  partition overwrite: replaying a batch replaces only its own partition.
* The control row is written only after the fact rows of its batch, so a
  reader can trust any batch that has a control row.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.expressions import date_key, minutes_between, round_half_even, time_key
from fleetlens.operators.median import median_by, median_of
from fleetlens.operators.state_table import path_exists
from fleetlens.operators.task_size import join_by_rows
from fleetlens.operators.tolerant import Target, check_rows, typed_rows
from fleetlens.plans import history

log = logging.getLogger(__name__)

# Weight bounds of the quality rule, both exclusive: 0 < kg < 10000.
MAX_PACKAGE_KG = 10000

# Per-delivery economics of the legacy pipeline: fuel = kg * 0.05 + 10 litres;
# revenue = 20000 + kg * 500; cost = (fuel * 5000 + 1500) / deliveries in the trip.
FUEL_PER_KG = 0.05
FUEL_BASE_LITERS = 10.0
REVENUE_BASE = 20000.0
REVENUE_PER_KG = 500.0
COST_PER_LITER = 5000.0
COST_FIXED = 1500.0

# Members the ETL writes without looking anything up.
ETL_MEMBER_STATUS = "Activo"
DEFAULT_CUSTOMER = (1, "Consumidor Final", "Individual")

EXTRACT_COLUMNS = [
    "delivery_id",
    "package_weight_kg",
    "delivery_status",
    "delivery_address",
    "trip_id",
    "vehicle_id",
    "driver_id",
    "route_id",
    "departure_datetime",
    "arrival_datetime",
    "trip_status",
]

FACT_COLUMNS = [
    "date_key",
    "scheduled_time_key",
    "vehicle_key",
    "driver_key",
    "route_key",
    "trip_id",
    "delivery_id",
    "tracking_number",
    "delivery_time_minutes",
    "delay_minutes",
    "package_weight_kg",
    "fuel_consumed_liters",
    "revenue_per_delivery",
    "delivery_status",
    "is_on_time",
    "customer_key",
    "etl_batch_id",
]

FACT_DDL = (
    "date_key int, scheduled_time_key int, vehicle_key bigint, driver_key bigint, route_key bigint, "
    "trip_id bigint, delivery_id bigint, tracking_number string, delivery_time_minutes double, "
    "delay_minutes double, package_weight_kg double, fuel_consumed_liters double, "
    "revenue_per_delivery double, delivery_status string, is_on_time boolean, customer_key bigint, "
    "etl_batch_id bigint"
)

CONTROL_DDL = (
    "batch_id bigint, extraction_date timestamp_ntz, total_deliveries bigint, total_revenue decimal(38,2), "
    "total_fuel_liters decimal(38,2), delayed_deliveries_count bigint"
)

MEMBERS_DDL = "dimension string, member_id bigint, status string, customer_name string, customer_type string"

# Columns the fact needs from the extract.
FACT_SOURCE_COLUMNS = [
    "trip_id",
    "delivery_id",
    "package_weight_kg",
    "delivery_status",
    "vehicle_id",
    "driver_id",
    "route_id",
    "departure_datetime",
    "arrival_datetime",
]


class Warehouse:
    """Folder layout of the warehouse tables under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    @property
    def fact(self) -> str:
        return self.path("fact_deliveries")

    @property
    def control(self) -> str:
        return self.path("control_daily_aggregates")

    @property
    def members(self) -> str:
        return self.path("etl_dimension_members")


# ---------------------------------------------------------------- transform steps


def extract(deliveries: DataFrame, trips: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Deliveries, one row per delivery_id, inner-joined to their trips.

    ``columns`` picks the extract columns (all eleven by default); repeats are
    removed on that projection.
    """
    cols = columns or EXTRACT_COLUMNS
    d = deliveries.select("delivery_id", "trip_id", "package_weight_kg", "delivery_status", "delivery_address")
    t = trips.select(
        "trip_id",
        "vehicle_id",
        "driver_id",
        "route_id",
        "departure_datetime",
        "arrival_datetime",
        F.col("status").alias("trip_status"),
    )
    picked = [c for c in cols if c != "trip_id"]
    return join_by_rows(d, t, "trip_id").select("trip_id", *picked).distinct()


def derive_kpis(rows: DataFrame) -> DataFrame:
    """Trip minutes (half-even, 2 places), weight as double, derived fuel and revenue, keys."""
    kg = F.col("package_weight_kg").cast("double")
    minutes = round_half_even(minutes_between("departure_datetime", "arrival_datetime"), 2)
    return rows.withColumns(
        {
            "minutes": minutes,
            "kg": kg,
            "fuel": round_half_even(kg * F.lit(FUEL_PER_KG) + F.lit(FUEL_BASE_LITERS), 2),
            "revenue": round_half_even(F.lit(REVENUE_BASE) + kg * F.lit(REVENUE_PER_KG), 2),
        }
    )


def quality_rule() -> F.Column:
    """Keep rows with minutes >= 0 and 0 < kg < 10000; NULL in either fails."""
    ok = (F.col("minutes") >= 0) & (F.col("kg") > 0) & (F.col("kg") < F.lit(float(MAX_PACKAGE_KG)))
    return F.coalesce(ok, F.lit(False))


def build_fact(kept: DataFrame, median: F.Column, batch_id: int | F.Column) -> DataFrame:
    """The 17-column ETL fact from kept rows; ``median`` and ``batch_id`` may be literals or columns."""
    batch = batch_id if isinstance(batch_id, F.Column) else F.lit(batch_id)
    return kept.select(
        date_key("arrival_datetime").alias("date_key"),
        time_key("departure_datetime").alias("scheduled_time_key"),
        F.col("vehicle_id").alias("vehicle_key"),
        F.col("driver_id").alias("driver_key"),
        F.col("route_id").alias("route_key"),
        "trip_id",
        "delivery_id",
        F.concat(F.lit("TRK-"), F.col("delivery_id").cast("string")).alias("tracking_number"),
        F.col("minutes").alias("delivery_time_minutes"),
        F.col("minutes").alias("delay_minutes"),
        F.col("kg").alias("package_weight_kg"),
        F.col("fuel").alias("fuel_consumed_liters"),
        F.col("revenue").alias("revenue_per_delivery"),
        "delivery_status",
        (F.col("minutes") <= median).alias("is_on_time"),
        F.lit(DEFAULT_CUSTOMER[0]).cast("bigint").alias("customer_key"),
        batch.cast("bigint").alias("etl_batch_id"),
    )


def etl_dimensions(kept: DataFrame) -> DataFrame:
    """Members the ETL derives: distinct vehicle, driver and route ids of kept rows, plus the default customer."""
    spark = kept.sparkSession
    parts = []
    for dim, col, status in [
        ("vehicle", "vehicle_id", ETL_MEMBER_STATUS),
        ("driver", "driver_id", ETL_MEMBER_STATUS),
        ("route", "route_id", None),
    ]:
        parts.append(
            kept.select(F.col(col).alias("member_id"))
            .filter(F.col("member_id").isNotNull())
            .distinct()
            .select(
                F.lit(dim).alias("dimension"),
                "member_id",
                F.lit(status).cast("string").alias("status"),
                F.lit(None).cast("string").alias("customer_name"),
                F.lit(None).cast("string").alias("customer_type"),
            )
        )
    key, name, ctype = DEFAULT_CUSTOMER
    parts.append(spark.createDataFrame([("customer", key, None, name, ctype)], MEMBERS_DDL))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def on_time_split(fact: DataFrame) -> DataFrame:
    """On-time and late fact rows, the check printed before loading."""
    return fact.agg(
        F.count_if(F.col("is_on_time")).cast("bigint").alias("on_time"),
        F.count_if(~F.col("is_on_time")).cast("bigint").alias("late"),
    )


def _totals() -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias("total_deliveries"),
        F.sum(F.col("revenue_per_delivery").cast("decimal(28,2)")).cast("decimal(38,2)").alias("total_revenue"),
        F.sum(F.col("fuel_consumed_liters").cast("decimal(28,2)")).cast("decimal(38,2)").alias("total_fuel_liters"),
        F.count_if(~F.col("is_on_time")).cast("bigint").alias("delayed_deliveries_count"),
    ]


def control_totals(fact_all: DataFrame, batch_id: int, run_time: dt.datetime) -> DataFrame:
    """One control row totalling the given fact rows."""
    return fact_all.agg(*_totals()).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(run_time).cast("timestamp_ntz").alias("extraction_date"),
        "total_deliveries",
        "total_revenue",
        "total_fuel_liters",
        "delayed_deliveries_count",
    )


# ---------------------------------------------------------------- runs


@dataclass
class EtlRun:
    """What one ETL run wrote and counted."""

    batch_id: int
    fact: DataFrame
    warehouse: Warehouse
    metrics: dict[str, int] = field(default_factory=dict)
    on_time: int = 0
    late: int = 0


def read_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.read.schema(FACT_DDL).parquet(wh.fact)


def read_control(spark: SparkSession, wh: Warehouse) -> DataFrame:
    rows = spark.read.schema(CONTROL_DDL).parquet(wh.control)
    return rows.select("batch_id", *[c for c in rows.columns if c != "batch_id"])


def _batches(spark: SparkSession, wh: Warehouse) -> set[int]:
    """Ids of the loaded batches, from the names of the fact's partition folders."""
    if not path_exists(spark, wh.fact):
        return set()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(wh.fact)
    folders = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [f.getPath().getName().partition("=") for f in folders]
    return {int(value) for name, _, value in names if name == "etl_batch_id"}


def run_etl(
    spark: SparkSession,
    deliveries: DataFrame,
    trips: DataFrame,
    wh: Warehouse,
    batch_id: int,
    run_time: dt.datetime | None = None,
) -> EtlRun:
    """The whole daily load under one batch id: fact, dimension members, control row, counters."""
    run_time = run_time or dt.datetime.now()
    seen, kept_obs = Observation("extracted"), Observation("transformed")
    rows = extract(deliveries, trips, FACT_SOURCE_COLUMNS).observe(seen, F.count(F.lit(1)).alias("n"))
    kept = (
        derive_kpis(rows)
        .filter(quality_rule())
        .observe(kept_obs, F.count(F.lit(1)).alias("n"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    errors = 0
    try:
        median = median_of(kept, "minutes")
        fact = build_fact(kept, F.lit(median).cast("double"), batch_id)
        _write_fact(fact, wh, batch_id, empty=median is None)
        try:
            etl_dimensions(kept).withColumn("etl_batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("etl_batch_id", "dimension").parquet(wh.members)
        except Exception:  # a failed dimension load does not stop the fact and totals
            log.exception("dimension load failed for batch %s", batch_id)
            errors += 1
        written = read_fact(spark, wh).filter(F.col("etl_batch_id") == batch_id)
        history.record_load(spark, wh.root, written, batch_id, run_time.date())
        split = on_time_split(written).first()
        log.info("batch %s: %s on time, %s late", batch_id, split["on_time"], split["late"])
        _write_control(spark, wh, written, batch_id, run_time)
        metrics = {
            # A plan that Spark finds to be empty may drop its observed counters.
            "records_extracted": rows.count() if median is None else int(seen.get["n"]),
            "records_transformed": 0 if median is None else int(kept_obs.get["n"]),
            "records_loaded": int(split["on_time"] + split["late"]),
            "errors": errors,
        }
        log.info("etl metrics %s", metrics)
        return EtlRun(batch_id, written, wh, metrics, int(split["on_time"]), int(split["late"]))
    finally:
        kept.unpersist()


def metrics_frame(spark: SparkSession, metrics: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [(metrics["records_extracted"], metrics["records_transformed"], metrics["records_loaded"], metrics["errors"])],
        "records_extracted bigint, records_transformed bigint, records_loaded bigint, errors bigint",
    )


# ---------------------------------------------------------------- incremental loads


def day_candidates(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Kept rows with their arrival day, before any batch bookkeeping."""
    rows = extract(deliveries, trips, FACT_SOURCE_COLUMNS)
    return derive_kpis(rows).filter(quality_rule()).withColumn("arrival_day", F.to_date("arrival_datetime"))


def run_daily_increment(
    spark: SparkSession,
    deliveries: DataFrame,
    trips: DataFrame,
    wh: Warehouse,
    day: dt.date,
    batch_id: int,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Load one arrival day as batch ``batch_id``, skipping deliveries already in other batches.

    Replaying the same day and batch id rewrites only that batch's partition
    with the same rows. The fact is searched only between the day's smallest
    and largest delivery id; its files are sorted by id, so Parquet skips the
    rest. The new rows are checkpointed before the write, which cuts their
    lineage from the fact table they are checked against.
    """
    run_time = run_time or dt.datetime.now()
    lo = F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    day_trips = trips.filter((F.col("arrival_datetime") >= lo) & (F.col("arrival_datetime") < hi))
    cands = derive_kpis(extract(deliveries, day_trips, FACT_SOURCE_COLUMNS)).filter(quality_rule())
    if path_exists(spark, wh.fact):
        cands = cands.checkpoint()
        cands = cands.join(_loaded_ids(spark, wh, cands, batch_id), "delivery_id", "left_anti")
    cands = cands.checkpoint()
    median = median_of(cands, "minutes")
    _write_fact(build_fact(cands, F.lit(median).cast("double"), batch_id), wh, batch_id, empty=median is None)
    written = read_fact(spark, wh).filter(F.col("etl_batch_id") == batch_id)
    history.record_load(spark, wh.root, written, batch_id, day)
    _write_control(spark, wh, written, batch_id, run_time)
    return written


def _loaded_ids(spark: SparkSession, wh: Warehouse, cands: DataFrame, batch_id: int) -> DataFrame:
    """Delivery ids that other batches hold, within the id range of ``cands``."""
    span = cands.agg(F.min("delivery_id").alias("first"), F.max("delivery_id").alias("last")).first()
    return read_fact(spark, wh).filter(
        F.col("delivery_id").between(F.lit(span["first"]), F.lit(span["last"])) & (F.col("etl_batch_id") != batch_id)
    ).select("delivery_id")


def _write_fact(fact: DataFrame, wh: Warehouse, batch_id: int, empty: bool) -> None:
    """Replace the fact rows of one batch. Without rows, its partition is emptied."""
    if empty:
        fact.drop("etl_batch_id").write.mode("overwrite").parquet(f"{wh.fact}/etl_batch_id={batch_id}")
        return
    fact.sortWithinPartitions("etl_batch_id", "delivery_id").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("etl_batch_id").parquet(wh.fact)


def _write_batch_totals(fact: DataFrame, wh: Warehouse, run_time: dt.datetime) -> None:
    """Store one row of totals for each batch in `fact`, in place of the batch's earlier one."""
    totals = fact.groupBy(F.col("etl_batch_id").cast("bigint").alias("batch_id")).agg(*_totals())
    totals.withColumn("extraction_date", F.lit(run_time).cast("timestamp_ntz")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(wh.path("batch_totals"))


def _write_control(spark: SparkSession, wh: Warehouse, fact: DataFrame, batch_id: int, run_time: dt.datetime) -> None:
    """Write the control row of a batch: totals of all batches so far, from the stored totals of each.

    `fact` holds the batch's own rows. Only these are read again, and batches that were loaded without
    totals; a replay replaces the batch's row.
    """
    mode = {"partitionOverwriteMode": "dynamic"}
    own = control_totals(fact, batch_id, run_time)
    own.write.mode("overwrite").options(**mode).partitionBy("batch_id").parquet(wh.path("batch_totals"))
    sums = [c for c in own.columns if c not in ("batch_id", "extraction_date")]
    every = spark.read.schema(own.schema).parquet(wh.path("batch_totals"))
    missing = sorted(_batches(spark, wh) - {r["batch_id"] for r in every.select("batch_id").collect()})
    if missing:
        _write_batch_totals(read_fact(spark, wh).filter(F.col("etl_batch_id").isin(missing)), wh, run_time)
        every = spark.read.schema(own.schema).parquet(wh.path("batch_totals"))
    row = every.agg(*[F.sum(c).cast(own.schema[c].dataType).alias(c) for c in sums]).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(run_time).cast("timestamp_ntz").alias("extraction_date"), *sums
    )
    row.write.mode("overwrite").options(**mode).partitionBy("batch_id").parquet(wh.control)


def backfill_days(
    spark: SparkSession,
    deliveries: DataFrame,
    trips: DataFrame,
    wh: Warehouse,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Load every arrival day as its own batch in one distributed job.

    Equivalent to running :func:`run_daily_increment` for each day in
    ascending order into an empty fact table: batch id = ``YYYYMMDD`` of the
    day, and each day's on-time median is taken over that day's rows only
    (an exact per-day median from per-value counts).
    """
    run_time = run_time or dt.datetime.now()
    cands = day_candidates(deliveries, trips).withColumn("day_batch", date_key("arrival_day").cast("bigint"))
    medians = median_by(cands, ["day_batch"], "minutes", "day_median")
    fact = build_fact(cands.join(medians, "day_batch"), F.col("day_median"), F.col("day_batch"))
    fact.repartitionByRange("etl_batch_id", "delivery_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("etl_batch_id").parquet(wh.fact)
    days = [r["day_batch"] for r in medians.select("day_batch").collect()]
    loaded = read_fact(spark, wh).filter(F.col("etl_batch_id").isin(days))
    _write_batch_totals(loaded, wh, run_time)
    history.record_backfill(spark, wh.root, loaded, {d: dt.datetime.strptime(str(d), "%Y%m%d").date() for d in days})
    _write_running_control(spark, wh, days)
    return read_fact(spark, wh)


def _write_running_control(spark: SparkSession, wh: Warehouse, batches: list[int]) -> None:
    """Write one control row for each of ``batches``: its totals and those of all batches before it."""
    totals = spark.read.schema(CONTROL_DDL).parquet(wh.path("batch_totals"))
    until = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    sums = {c: F.sum(c).over(until).cast(totals.schema[c].dataType) for c in totals.columns if c.startswith(("total_", "delayed_"))}
    totals.withColumns(sums).filter(F.col("batch_id").isin(batches)).coalesce(1).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(wh.control)


def latest_arrival_day(trips: DataFrame) -> dt.date:
    """Date of the latest recorded arrival (one scalar aggregate)."""
    return trips.agg(F.max(F.to_date("arrival_datetime")).alias("d")).first()["d"]


def read_as_of(spark: SparkSession, wh: Warehouse, batch_id: int) -> DataFrame:
    """The fact as it stood right after batch ``batch_id``: every row of batches <= it.

    Batches are never rewritten by later ones, so this is exact. :func:`history.dimensions_as_of` has the
    dimension members of that time.
    """
    return read_fact(spark, wh).filter(F.col("etl_batch_id") <= batch_id)


def rejects(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Every delivery that the ETL leaves out of the fact, with the first reason that applies."""
    t = trips.select("trip_id", "departure_datetime", "arrival_datetime", F.lit(True).alias("known"))
    minutes = round_half_even(minutes_between("departure_datetime", "arrival_datetime"), 2)
    kg = F.col("package_weight_kg")
    reason = (
        F.when(F.col("known").isNull(), "no_trip")
        .when(minutes.isNull(), "no_arrival")
        .when(minutes < 0, "negative_duration")
        .when(kg.isNull(), "no_weight")
        .when((kg <= 0) | (kg >= MAX_PACKAGE_KG), "bad_weight")
    )
    rows = deliveries.select("delivery_id", "trip_id", "package_weight_kg").join(t, "trip_id", "left").select(
        "delivery_id", "trip_id", reason.alias("reason"), minutes.alias("delivery_time_minutes"), "package_weight_kg"
    )
    return rows.filter(F.col("reason").isNotNull()).distinct()


# ---------------------------------------------------------------- tolerant load into the typed fact

FACT_TARGET = Target(
    required=("delivery_id", "trip_id"),
    numeric={
        "delivery_time_minutes": "int",
        "delay_minutes": "int",
        "package_weight_kg": "decimal(10,2)",
        "fuel_consumed_liters": "decimal(10,2)",
        "revenue_per_delivery": "decimal(10,2)",
    },
    rounded_even=("delivery_time_minutes", "delay_minutes"),
    max_chars={"tracking_number": 50, "delivery_status": 20},
)


def tolerant_load(spark: SparkSession, fact_rows: DataFrame, table: str, quarantine: str, batch_id: int) -> DataFrame:
    """Add the rows of a batch that fit the typed fact ``table``; quarantine the others with their reason.

    Columns are matched by name, and those that the rows lack get the table's defaults. Loading a batch again
    replaces it. Returns ``delivery_id, loaded, reason`` per input row.
    """
    checked = check_rows(fact_rows, FACT_TARGET).checkpoint()
    rows = typed_rows(checked, FACT_TARGET).withColumn("delivery_key", F.col("delivery_id")).drop("etl_batch_id")
    spark.sql(f"INSERT OVERWRITE {table} PARTITION (etl_batch_id = {int(batch_id)}) BY NAME SELECT * FROM {{rows}}", rows=rows)
    checked.filter(~F.col("loaded")).drop("etl_batch_id").write.mode("overwrite").parquet(f"{quarantine}/etl_batch_id={int(batch_id)}")
    return checked.select("delivery_id", "loaded", "reason")


ETL_REJECTS_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, trip_id, package_weight_kg AS kg FROM deliveries),
x AS (SELECT d.*, t.trip_id AS known,
             round_even(date_diff('microsecond', t.departure_datetime, t.arrival_datetime)::DOUBLE / 60000000.0 * 100, 0) / 100
               AS minutes
      FROM d LEFT JOIN trips t ON d.trip_id = t.trip_id),
r AS (SELECT delivery_id, trip_id,
             CASE WHEN known IS NULL THEN 'no_trip' WHEN minutes IS NULL THEN 'no_arrival' WHEN minutes < 0 THEN 'negative_duration'
                  WHEN kg IS NULL THEN 'no_weight' WHEN kg <= 0 OR kg >= 10000 THEN 'bad_weight' END AS reason,
             minutes AS delivery_time_minutes, kg AS package_weight_kg FROM x)
SELECT * FROM r WHERE reason IS NOT NULL
"""

# Reference SQL of one load (batch 1) into an empty fact table, for DuckDB over the same tables.
ETL_DAILY_LOAD_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, trip_id, package_weight_kg, delivery_status FROM deliveries),
x AS (SELECT d.*, t.vehicle_id, t.driver_id, t.route_id, t.departure_datetime, t.arrival_datetime,
        round_even(date_diff('microsecond', t.departure_datetime, t.arrival_datetime)::DOUBLE
                   / 60000000.0 * 100, 0) / 100 AS minutes,
        d.package_weight_kg::DOUBLE AS kg
      FROM d JOIN trips t ON d.trip_id = t.trip_id),
k AS (SELECT * FROM x WHERE minutes >= 0 AND kg > 0 AND kg < 10000),
m AS (SELECT median(minutes) AS med FROM k)
SELECT (year(arrival_datetime) * 10000 + month(arrival_datetime) * 100 + day(arrival_datetime))::INT AS date_key,
       (hour(departure_datetime) * 100 + minute(departure_datetime))::INT AS scheduled_time_key,
       vehicle_id AS vehicle_key, driver_id AS driver_key, route_id AS route_key, trip_id, delivery_id,
       'TRK-' || delivery_id AS tracking_number, minutes AS delivery_time_minutes, minutes AS delay_minutes,
       kg AS package_weight_kg, round_even((kg * 0.05 + 10) * 100, 0) / 100 AS fuel_consumed_liters,
       round_even((20000 + kg * 500) * 100, 0) / 100 AS revenue_per_delivery, delivery_status,
       minutes <= (SELECT med FROM m) AS is_on_time, 1::BIGINT AS customer_key, 1::BIGINT AS etl_batch_id
FROM k
"""

ETL_DIMENSIONS_SQL = """
WITH f AS (""" + ETL_DAILY_LOAD_SQL + """)
SELECT DISTINCT 'vehicle' AS dimension, vehicle_key AS member_id, 'Activo' AS status,
       NULL::VARCHAR AS customer_name, NULL::VARCHAR AS customer_type FROM f WHERE vehicle_key IS NOT NULL
UNION ALL SELECT DISTINCT 'driver', driver_key, 'Activo', NULL, NULL FROM f WHERE driver_key IS NOT NULL
UNION ALL SELECT DISTINCT 'route', route_key, NULL, NULL, NULL FROM f WHERE route_key IS NOT NULL
UNION ALL SELECT 'customer', 1, NULL, 'Consumidor Final', 'Individual'
"""

ON_TIME_SPLIT_SQL = """
WITH f AS (""" + ETL_DAILY_LOAD_SQL + """)
SELECT count(*) FILTER (WHERE is_on_time)::BIGINT AS on_time, count(*) FILTER (WHERE NOT is_on_time)::BIGINT AS late
FROM f
"""

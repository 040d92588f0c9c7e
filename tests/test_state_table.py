"""State tables: only touched parts are written, in any order of batches, also when one runs again."""

import random

from pyspark.sql import functions as F

from fleetlens.operators.state_table import StateTable, hash_part
from fleetlens.session import run_folder

DDL = "id bigint, at bigint, name string"


def table(spark):
    return StateTable(run_folder(spark, "state-test"), DDL, ("id",), ("at",), hash_part("id", 32))


def slots(spark, state):
    """Batch that wrote each part's slots."""
    stored = spark.read.parquet(state.path).groupBy("part", "slot").agg(F.max("batch_id").alias("b")).collect()
    return {(str(r["part"]), r["slot"]): r["b"] for r in stored}


def test_a_batch_with_one_key_writes_one_part(spark):
    state = table(spark)
    state.update(spark.range(1000).select("id", F.lit(5).alias("at"), F.lit("old").alias("name")), 0)
    before = slots(spark, state)
    touched = state.update(spark.createDataFrame([(7, 9, "new")], DDL), 1)
    after = slots(spark, state)
    assert len(touched) == 1 and {k: after[k] for k in before} == before and len(after) == len(before) + 1
    rows = {r["id"]: r["name"] for r in state.read(spark).collect()}
    assert len(rows) == 1000 and [k for k, v in rows.items() if v == "new"] == [7]
    few = state.read_for(spark.createDataFrame([(7,), (7,)], "id bigint"))
    assert 0 < few.count() < 100 and few.where("id = 7").first()["name"] == "new"
    assert f"PartitionFilters: [isnotnull(part" in (plan := few._jdf.queryExecution().toString()) and f"= {touched[0]})" in plan


def test_late_rows_and_replays_leave_the_last_row(spark):
    rng, state, want = random.Random(1), table(spark), {}
    for batch in range(4):
        rows = [(k, rng.randrange(10**6), f"{batch}") for k in rng.sample(range(40), 12)]
        for k, at, name in rows:
            want[k] = max(want.get(k, (-1, "")), (at, name))
        frame = spark.createDataFrame(rows, DDL)
        if batch == 2:  # stopped after part of its rows, then run again
            state.update(frame.limit(5), batch)
        state.update(frame, batch)
    assert {r["id"]: (r["at"], r["name"]) for r in state.read(spark).collect()} == want
    state.update(spark.createDataFrame([], DDL), 9)
    assert state.read(spark).count() == len(want)

import random
import statistics

import pytest

from fleetlens.operators import median

NAN, FAR = float("nan"), 1e300


@pytest.mark.parametrize("values", [
    [], [None], [NAN, None], [5.0], [1.0, 2.0], [3.0, 3.0, 3.0, 9.0], [-FAR, -1.5, 0.25, FAR], [None, NAN, -2.0, 4.0, 4.5],
])
def test_median_of_few_values(spark, values):
    known = [v for v in values if v is not None and v == v]
    found = median.median_of(spark.createDataFrame([(v,) for v in values], "x double"), "x")
    assert found == (statistics.median(known) if known else None)


@pytest.mark.parametrize("n", [4000, 4001])
def test_median_of_close_values_takes_several_passes(spark, monkeypatch, n):
    monkeypatch.setattr(median, "RANGES", 4)
    rng = random.Random(n)
    values = [1000 + rng.random() / 100 for _ in range(n)] + [0.0, 1e9] * 50
    passes, histogram = [], median._histogram
    monkeypatch.setattr(median, "_histogram", lambda *a: passes.append(histogram(*a)) or passes[-1])
    assert median.median_of(spark.createDataFrame([(v,) for v in values], "x double"), "x") == pytest.approx(statistics.median(values), abs=0, rel=1e-15)
    assert len(passes) > 3 and max(map(len, passes)) <= 4


def test_whole_minutes_take_one_pass(spark, monkeypatch):
    passes, histogram = [], median._histogram
    monkeypatch.setattr(median, "_histogram", lambda *a: passes.append(histogram(*a)) or passes[-1])
    assert median.median_of(spark.range(1441).selectExpr("int(id) AS x"), "x") == 720.0
    assert len(passes) == 1

"""Nearest waypoints from the grid against a comparison with every waypoint."""

import math
import random

from pyspark.sql import functions as F

from fleetlens.operators.waypoint_grid import with_near_points
from fleetlens.sources.tables import Tables


def test_nearest_point_is_among_a_few(spark):
    rng = random.Random(3)
    routes = {1: [(4 + k / 20, -75 + math.sin(k / 9)) for k in range(100)], 2: [(0.0, 0.0)], 3: [(rng.uniform(-80, 80), rng.uniform(-170, 170)) for _ in range(60)],
              4: [(5.0, 5.0)] * 9, 5: []}
    rows = [(r, points[:30]) for r, points in routes.items()] + [(1, routes[1][30:]), (3, routes[3][30:])]
    waypoints = spark.createDataFrame(rows, "route_id int, waypoints array<struct<lat:double,lon:double>>")
    places = []
    for r, points in routes.items():
        for _ in range(300 if points else 1):
            lat, lon = rng.choice(points or [(0.0, 0.0)])
            far = 10 ** rng.uniform(-3, 2.3)
            places.append((r, (lat + rng.uniform(-far, far), lon + rng.uniform(-far, far))))
        places += [(r, p) for p in points] + [(r, (1e7, -1e9))]
    pings = spark.createDataFrame(places, "route_id int, at struct<lat:double,lon:double>")
    found = with_near_points(pings, waypoints, "at").collect()
    assert len(found) == len(places)
    looked_at = 0
    for r in found:
        own = [math.dist(r["at"], p) for p in routes[r["route_id"]]]
        assert min((math.dist(r["at"], p) for p in r["near"] or []), default=None) == min(own, default=None)
        looked_at += len(r["near"]) if r["route_id"] == 1 else 0
    assert looked_at < 0.4 * 100 * sum(r["route_id"] == 1 for r in found)


def test_real_pings_are_compared_with_few_waypoints(spark, sf001):
    t = Tables(spark, sf001)
    found = with_near_points(t.vehicle_pings, t.route_waypoints, "current_location").where("near IS NOT NULL AND n_points > 20")
    row = found.agg(F.avg(F.size("near")), F.avg("n_points")).first()
    assert row[0] < 0.3 * row[1]

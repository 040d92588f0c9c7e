"""The nearest of many points, found by looking at a few: a grid that grows coarser with the distance.

Around the points of each route lie squares with one centre, each four times as wide as the one before and
all cut into as many cells. A cell holds the points that can be the nearest one to some place in it: those no
farther from its closest spot than the best point is from its farthest spot. A place is looked up in the
smallest square that holds it, so places near the route find fine cells, and far ones coarse cells with the
few points on their side of the route.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 12  # per side of a square
GROWTH = 4.0
SQUARES = 6  # the last one is at least 1,000 degrees wide, more than any two places on earth lie apart
LEAST_HALF = 0.5
BEYOND = SQUARES * CELLS**2


def _cells(points: np.ndarray, lat: float, lon: float, half: float) -> tuple[np.ndarray, np.ndarray]:
    """For every cell of a grid, how many of ``points`` (lat, lon) it holds; and their positions, cell by cell."""
    counts, held = [], []
    k = np.arange(CELLS**2)
    for square in range(SQUARES):
        reach = half * GROWTH**square
        width = 2 * reach / CELLS
        near, far = 0.0, 0.0
        for low, at in ((lat - reach + k // CELLS * width, points[:, 0]), (lon - reach + k % CELLS * width, points[:, 1])):
            before, after = low[:, None] - at, at - low[:, None] - width
            near = near + np.maximum(np.maximum(before, after), 0) ** 2
            far = far + np.maximum(np.abs(before), np.abs(after)) ** 2
        can_be_nearest = near <= far.min(1, keepdims=True) * 1.000001 + 1e-12
        counts.append(can_be_nearest.sum(1))
        held.append(np.nonzero(can_be_nearest)[1])
    return np.concatenate(counts), np.concatenate(held)


def _cells_of_routes(points: pa.Array, lat: pa.Array, lon: pa.Array, half: pa.Array) -> pa.Array:
    """The points of every cell of each route; one more cell, for places beyond all squares, holds them all."""
    counts, coordinates = [np.empty(0, np.int64)], [np.empty((0, 2))]
    for own, *square in zip(points.to_pylist(), lat.to_pylist(), lon.to_pylist(), half.to_pylist()):
        places = np.array([(p["lat"], p["lon"]) for p in own]).reshape(-1, 2)
        n, held = _cells(places, *square) if own else (np.zeros(BEYOND, np.int64), np.empty(0, np.int64))
        counts += [n, np.array([len(own)])]
        coordinates += [places[held], places]
    found = np.concatenate(coordinates)
    structs = pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["lat", "lon"])
    cells = pa.ListArray.from_arrays(np.r_[0, np.cumsum(np.concatenate(counts))].astype(np.int32), structs)
    return pa.ListArray.from_arrays(np.arange(len(points) + 1, dtype=np.int32) * (BEYOND + 1), cells)


def _cell(place: Column) -> Column:
    """Number of the cell of ``place`` in the grid of its route."""
    north, east = place["lat"] - F.col("center_lat"), place["lon"] - F.col("center_lon")
    far = F.greatest(F.abs(north), F.abs(east)) / F.col("half")
    square = F.when(far <= 1, 0).otherwise(F.ceil(F.log(GROWTH, far)).cast("int"))
    reach = F.col("half") * F.pow(F.lit(GROWTH), square)

    def step(offset: Column) -> Column:
        return F.least(F.greatest(F.floor((offset + reach) / (reach * (2 / CELLS))).cast("int"), F.lit(0)), F.lit(CELLS - 1))

    return F.when(square >= SQUARES, BEYOND).otherwise((square * CELLS + step(north)) * CELLS + step(east))


def with_near_points(places: DataFrame, waypoints: DataFrame, place: str) -> DataFrame:
    """Adds to ``places`` (route_id and the point ``place``) what is known of the route's waypoints.

    ``waypoints`` has ``route_id`` and a list of points; a route may have several rows. ``n_points`` is the
    number of the route's points, NULL for an unknown route; ``near`` holds those among which the nearest
    one is, and is NULL where the place is unknown.
    """
    lat, lon = F.col("p.lat"), F.col("p.lon")
    routes = waypoints.select("route_id", F.explode_outer("waypoints").alias("p")).groupBy("route_id").agg(
        F.count("p").alias("n_points"), F.collect_list(F.when(lat.isNotNull() & lon.isNotNull(), F.col("p"))).alias("points"),
        ((F.min(lat) + F.max(lat)) / 2).alias("center_lat"), ((F.min(lon) + F.max(lon)) / 2).alias("center_lon"),
        (F.greatest(F.max(lat) - F.min(lat), F.max(lon) - F.min(lon), F.lit(2 * LEAST_HALF)) / 2).alias("half"),
    )
    cells_of = F.arrow_udf(_cells_of_routes, "array<array<struct<lat:double,lon:double>>>")
    cells = routes.select("route_id", F.posexplode(cells_of("points", "center_lat", "center_lon", "half")).alias("cell", "near"))
    squares = routes.select("route_id", "n_points", "center_lat", "center_lon", "half")
    found = places.join(squares, "route_id", "left").withColumn("cell", _cell(F.col(place)))
    return found.join(cells, ["route_id", "cell"], "left").select(*[places[c] for c in places.columns], "n_points", "near")

"""Distances to the nearest place, against a table of all distances."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from zonal.operators import nearest
from zonal.operators.nearest import EARTH_RADIUS_M, nearest_distances


def apart(a, b):
    """Great-circle distance by the haversine formula."""
    (lon1, lat1), (lon2, lat2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_places_near_and_far(spark):
    r = random.Random(2)
    city_point = lambda: (-0.37 + r.gauss(0, 0.03), 39.47 + r.gauss(0, 0.03))
    anywhere = lambda: (r.uniform(-180, 180), r.uniform(-90, 90))
    points = [*(city_point() for _ in range(300)), *(anywhere() for _ in range(60)), (180.0, 10.0), (0.0, 90.0)]
    places = {"dense": [city_point() for _ in range(900)], "far": [(-179.9, 10.0), (100.0, 89.0)],
              "mixed": [*(anywhere() for _ in range(50)), *points[:3], *points[:3]], "one": [city_point()]}
    table = spark.createDataFrame([(k, *p) for k, p in enumerate(points)] + [(999, None, 3.0)], "id long, lon double, lat double")
    rows = [(kind, *p) for kind, found in places.items() for p in found] + [("nowhere", None, None)]
    got = nearest_distances(table, spark.createDataFrame(rows, "kind string, lon double, lat double"), "kind").collect()
    assert len(got) == len(points) * len(places)
    for row in got:
        best = min(apart(points[row.id], p) for p in places[row.kind])
        assert row.distance_m == pytest.approx(best, rel=1e-7, abs=0.1 if best > 1e7 else 1e-3)
    none = table.limit(0)
    assert nearest_distances(none, spark.createDataFrame(rows, "kind string, lon double, lat double"), "kind").collect() == []


def test_points_of_a_crowded_cube_are_spread(spark, monkeypatch):
    monkeypatch.setattr(nearest, "POINTS_PER_GROUP", 7)
    points = spark.range(40).select("id", (F.col("id") * 1e-6).alias("lon"), F.lit(39.0).alias("lat"))
    places = spark.range(90).select(F.lit("a").alias("kind"), (F.col("id") * 1e-6).alias("lon"), F.lit(39.0).alias("lat"))
    found = nearest_distances(points, places, "kind")
    assert "CoGroup" in found._jdf.queryExecution().toString()  # places reach a cube once, not each of its points
    assert {r.id: r.distance_m for r in found.collect()} == pytest.approx(dict.fromkeys(range(40), 0.0))

"""Distance from every point to its nearest place, however far that is.

Positions become points on the unit sphere, where the straight distance grows with the
great-circle distance, so neither the poles nor the date line need care.  Space is cut
into cubes, and these into smaller ones.  From the whole sphere down, each cube with
points keeps the cubes with places that may hold a nearest one: those not farther away
than the farthest corner of the best one.  Only the places in the smallest cubes kept
are compared with the points, all those of a cube at once, so that a place is sent to
each cube near it and not to each point.  All steps are joins on cubes; no step depends on how far
points and places lie apart, and no two tables are multiplied.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.session import cut_lineage

EARTH_RADIUS_M = 6371008.8
AXES = ("x", "y", "z")
STEP = 2       # each cube is cut into 4 parts along every axis
DEEPEST = 10   # about 12 metres
FIRST_CUBES = 64     # with points or places, where the search begins
PLACES_PER_CUBE = 100  # of a kind, on average, at the smallest size used
POINTS_PER_GROUP = 20_000
PAIRS_AT_ONCE = 200_000  # distances that a task holds


def unit_vector(lon: Column, lat: Column) -> dict[str, Column]:
    """The axes of a position in degrees on the unit sphere."""
    lon, lat = F.radians(lon), F.radians(lat)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def metres(squared: Column) -> Column:
    """Great-circle distance in metres for the square of a straight one on the unit sphere."""
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(squared) / 2, F.lit(1.0)))


def _cube(level: int) -> Column:
    """Number of the cube that holds (x, y, z)."""
    parts = 1 << STEP * level
    return reduce(lambda number, axis: number * parts + F.least(F.floor((F.col(axis) + 1) / 2 * parts), F.lit(parts - 1)),
                  AXES, F.lit(0).cast("long"))


def _boxes(points: DataFrame, level: int, up: Column, by: list[str]) -> DataFrame:
    """The space that the points in each cube take, with the larger cube ``up`` around it."""
    bounds = [f(axis).alias(f"{axis}{side}") for axis in AXES for f, side in ((F.min, 0), (F.max, 1))]
    return points.groupBy(*by, up.alias("up"), _cube(level).alias("cube")).agg(*bounds)


def _cubes(points: DataFrame, *by: str) -> list[int]:
    """About how many cubes of each level hold a point (of each kind)."""
    return [*points.agg(*(F.approx_count_distinct(F.struct(*by, _cube(level))) for level in range(DEEPEST + 1))).first()]


def _between(a: str, b: str) -> tuple[Column, Column]:
    """Squares of the least and greatest distance between two boxes."""
    least, most = [], []
    for axis in AXES:
        a0, a1, b0, b1 = (F.col(f"{side}.{axis}{end}") for side in (a, b) for end in (0, 1))
        least.append(F.pow(F.greatest(a0 - b1, b0 - a1, F.lit(0.0)), 2))
        most.append(F.pow(F.greatest(a1 - b0, b1 - a0), 2))
    return sum(least[1:], least[0]), sum(most[1:], most[0])


def _nearest(points: pa.Table, places: pa.Table) -> pa.Table:
    """Square of the distance from every point to its nearest place of each kind."""
    at = [points[axis].to_numpy() for axis in AXES]
    found = []
    for kind in places["kind"].unique():
        to = [places.filter(pc.equal(places["kind"], kind))[axis].to_numpy() for axis in AXES]
        rows = max(1, PAIRS_AT_ONCE // len(to[0]))
        nearest = [np.fmin.reduce([
            np.fmin.reduce(sum((p[k:k + rows, None] - q[None, j:j + PAIRS_AT_ONCE]) ** 2 for p, q in zip(at, to)), axis=1)
            for j in range(0, len(to[0]), PAIRS_AT_ONCE)]) for k in range(0, len(at[0]), rows)]
        if nearest:
            found.append(pa.table({"id": points["id"], "kind": pa.repeat(kind, len(points)), "squared": np.concatenate(nearest)}))
    none = pa.table({"id": points["id"].slice(0, 0), "kind": places["kind"].slice(0, 0), "squared": pa.array([], pa.float64())})
    return pa.concat_tables(found) if found else none


def nearest_distances(points: DataFrame, places: DataFrame, kind: str) -> DataFrame:
    """``id``, ``kind`` and ``distance_m`` to the nearest place of each kind, for every point.

    ``points`` has id (unique), lon and lat, ``places`` has the kind, lon and lat, all in
    degrees.  Points without a position are left out, and so are kinds without a place.
    Ties and repeated places change nothing.
    """
    def on_sphere(df: DataFrame, *columns: str) -> DataFrame:
        return df.filter("lon is not null and lat is not null and not isnan(lon) and not isnan(lat)") \
            .select(*columns, *(c.alias(axis) for axis, c in unit_vector(F.col("lon"), F.col("lat")).items()))

    points = cut_lineage(on_sphere(points, "id"))
    places = cut_lineage(on_sphere(places, kind).distinct())
    around, holding = _cubes(points), _cubes(places, kind)
    first = max([1, *(k for k in range(DEEPEST) if max(around[k], holding[k]) <= FIRST_CUBES)])
    total = places.count()
    last = next((k for k in range(first, DEEPEST) if total <= PLACES_PER_CUBE * holding[k]), DEEPEST)
    # At first all places are near the one cube that holds everything.
    pairs = places.select(kind, F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).distinct()
    for level in range(first, last + 1):
        up = _cube(0 if level == first else level - 1)
        here, there = _boxes(points, level, up, []), _boxes(places, level, up, [kind])
        met = here.join(pairs, F.col("up") == F.col("a")) \
            .select(F.struct(*here.columns).alias("here"), F.col(kind).alias("k"), F.col("b").alias("over")) \
            .join(there, (F.col(kind) == F.col("k")) & (F.col("up") == F.col("over"))) \
            .select(kind, "here", F.struct(*there.columns).alias("there"))
        least, most = _between("here", "there")
        met = met.select(kind, F.col("here.cube").alias("a"), F.col("there.cube").alias("b"), least.alias("least"), most.alias("most"))
        bound = met.groupBy(kind, "a").agg(F.min("most").alias("bound"))
        # A little room for rounding keeps ties.
        pairs = cut_lineage(met.join(bound, [kind, "a"]).filter(F.col("least") <= F.col("bound") * (1 + 1e-9) + 1e-30)
                            .select(kind, "a", "b"))
    # Each group is a cube's points, or some of them, and every place that may be nearest to one.
    points = points.withColumn("a", _cube(last))
    groups = points.groupBy("a").agg(F.ceil(F.count("*") / POINTS_PER_GROUP).alias("groups"))
    placed = points.join(groups, "a").select("a", F.pmod(F.xxhash64("id"), "groups").alias("g"), "id", *AXES)
    near = pairs.join(places.withColumn("b", _cube(last)), [kind, "b"]).join(groups, "a") \
        .select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("g"), F.col(kind).alias("kind"), *AXES)
    types = dict(points.dtypes)["id"], dict(places.dtypes)[kind]
    found = placed.groupBy("a", "g").cogroup(near.groupBy("a", "g")).applyInArrow(_nearest, f"id {types[0]}, kind {types[1]}, squared double")
    return found.select("id", F.col("kind").alias(kind), metres(F.col("squared")).alias("distance_m"))

"""Data behind interactive maps of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.plans.common import city
from zonal.session import cut_lineage, run_folder
from zonal.sources.tables import FACILITY_LAYERS

ZOOMS = range(10, 19)


def tile_pyramid(points: DataFrame, zooms: range = ZOOMS) -> DataFrame:
    """Points (layer, lon, lat) gathered into one marker per web map tile, layer and zoom level.

    ``n`` counts the points, ``lon`` and ``lat`` are their means.  Points beyond the
    map's edge, near the poles, and without a position are left out.  Only the deepest level
    reads the points; every other one adds up the four tiles below each of its own.
    """
    deepest = max(zooms)
    tiles = 1 << deepest
    lon, lat = F.radians("lon"), F.radians("lat")
    x = F.floor((lon + math.pi) / (2 * math.pi) * tiles)
    y = F.floor((1 - F.asinh(F.tan(lat)) / math.pi) / 2 * tiles)
    keys = ["layer", "tile_x", "tile_y"]
    level = cut_lineage(points.select("layer", x.alias("tile_x"), y.alias("tile_y"), "lon", "lat")
                        .filter(F.col("tile_x").between(0, tiles - 1) & F.col("tile_y").between(0, tiles - 1))
                        .groupBy(*keys).agg(F.count("*").alias("n"), F.sum("lon").alias("lon"), F.sum("lat").alias("lat")))
    up = F.explode(F.array(*(F.lit(z) for z in zooms)))
    shift = deepest - F.col("zoom")
    # Each tile of the deepest level counts in the one above it at every level.
    return level.withColumn("zoom", up).groupBy(
        "layer", "zoom", *((F.floor(F.col(t) / F.pow(F.lit(2.0), shift))).cast("int").alias(t) for t in ("tile_x", "tile_y"))) \
        .agg(F.sum("n").alias("n"), (F.sum("lon") / F.sum("n")).alias("lon"), (F.sum("lat") / F.sum("n")).alias("lat"))


def map_tiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the markers of all facility layers, a folder for each zoom level, and return them."""
    c = city(spark, folder)
    points = None
    for name in FACILITY_LAYERS:
        layer = c.layer(name).select("layer", F.explode("pos").alias("p")).select("layer", F.col("p.x").alias("lon"), F.col("p.y").alias("lat"))
        points = layer if points is None else points.union(layer)
    path = out or f"{run_folder(spark, 'map_tiles')}/tiles"
    tile_pyramid(points).write.mode("overwrite").partitionBy("zoom").parquet(path)
    return spark.read.parquet(path).select("layer", "zoom", "tile_x", "tile_y", "n", "lon", "lat")

"""Reading the input tables of a city: zones, census cells and point layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.geometry import members, wkb_to_geometry, with_positions

ZONE_TABLE = "district_pieces"
CENSUS_TABLE = "padron_cells"

# The facility point layers, in reporting order.
FACILITY_LAYERS = ["health_centres", "schools", "housing_units",
                   "youth_centres", "elderly_centres", "civic_centres"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder, by name."""
    return spark.read.parquet(table_path(folder, name))


def feature_id_column(df: DataFrame) -> str:
    """A layer's identifier is its first column."""
    return df.columns[0]


def read_layer(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """A point layer with ``layer``, ``feature_id``, ``geom_type`` and ``pos``
    (the positions of its Point or MultiPoint, NULL when unusable).

    ``columns`` are extra source columns to keep (pruned at the scan
    otherwise).
    """
    df = read_table(spark, folder, name)
    fid = feature_id_column(df)
    keep = [c for c in (columns or []) if c not in (fid, "geometry")]
    base = df.select(F.lit(name).alias("layer"), F.col(fid).cast("long").alias("feature_id"),
                     *keep, "geometry")
    return with_positions(base, "geometry", drop=True)


def read_silver_layer(spark: SparkSession, path: str, name: str,
                      columns: list[str] | None = None) -> DataFrame:
    """A silver point layer (WKB geometry) in the same shape as ``read_layer``."""
    df = spark.read.parquet(path)
    fid = feature_id_column(df)
    keep = [c for c in (columns or []) if c not in (fid, "geometry")]
    g = df.select(F.lit(name).alias("layer"), F.col(fid).cast("long").alias("feature_id"), *keep,
                  wkb_to_geometry(F.col("geometry")).alias("_g"))
    return g.select("layer", "feature_id", *keep, F.col("_g.type").alias("geom_type"),
                    F.when(F.col("_g").isNotNull(), members(F.col("_g"))).alias("pos"))

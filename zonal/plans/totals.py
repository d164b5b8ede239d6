"""Facilities and distinct sites at every level, from one small table that later deliveries extend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.text import fold_category_compact
from zonal.plans.common import ZONE_KEY, City, city
from zonal.session import run_folder

# The column that says what kind of facility a row is.
CATEGORIES = {"health_centres": "tipo", "schools": "regimen", "housing_units": "uso", "youth_centres": None,
              "elderly_centres": "tipus", "civic_centres": "equipamiento"}
SKETCH_BITS = 12  # distinct counts are off by about 1.6 %
LEVELS = [ZONE_KEY, "layer", "category"]


def counted_sites(c: City) -> DataFrame:
    """``n`` facilities and a mergeable sketch of their positions for each zone, layer and folded category.

    Values are folded after counting, so few rows pass through Python.
    """
    rows = None
    for name, column in CATEGORIES.items():
        own = c.assigned(name, [column] if column else None).filter(F.col(ZONE_KEY).isNotNull())
        own = own.select(ZONE_KEY, "layer", (F.col(column) if column else F.lit(None)).cast("string").alias("raw"), F.posexplode("pos").alias("k", "p"))
        rows = own if rows is None else rows.union(own)
    site = F.xxhash64("p.x", "p.y")
    raw = rows.groupBy(ZONE_KEY, "layer", "raw").agg(F.count_if(F.col("k") == 0).alias("n"), F.hll_sketch_agg(site, SKETCH_BITS).alias("sites"))
    return raw.withColumn("category", fold_category_compact(F.col("raw"))).groupBy(*LEVELS) \
        .agg(F.sum("n").alias("n"), F.hll_union_agg("sites").alias("sites"))


def totals_at_every_level(counted: DataFrame) -> DataFrame:
    """``n`` and ``n_sites`` for the city (level 0), zones (1), their layers (2) and the categories of these (3).

    ``counted`` may hold the rows of several deliveries.  Columns that a level doesn't use
    are null; at level 3 a null category is a group of its own.
    """
    sums = F.sum("n").alias("n"), F.hll_sketch_estimate(F.hll_union_agg("sites")).alias("n_sites")
    whole = counted.agg(*sums)  # has its row even without facilities
    levels = whole.select(F.lit(0).alias("level"), *(F.lit(None).cast("string").alias(c) for c in LEVELS), "n", "n_sites")
    for k in range(1, len(LEVELS) + 1):
        unused = (F.lit(None).cast("string").alias(c) for c in LEVELS[k:])
        levels = levels.union(counted.groupBy(*LEVELS[:k]).agg(*sums).select(F.lit(k), *LEVELS[:k], *unused, "n", "n_sites"))
    return levels.fillna(0, ["n", "n_sites"])


def service_totals(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Add a folder's facilities to the table ``stored`` and return the totals of all it holds.

    Without ``stored`` a new table is begun.  Earlier deliveries aren't read again, only their counts.
    """
    path = stored or f"{run_folder(spark, 'service_totals')}/counted"
    counted_sites(city(spark, folder)).write.mode("append").parquet(path)
    return totals_at_every_level(spark.read.parquet(path))

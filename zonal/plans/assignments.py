"""Jobs built on the point-to-zone assignment: lookups, gaps, counts, CRS checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.crs import transform
from zonal.functions.measures import rate_per, rate_per_1000, row_total
from zonal.functions.text import fold_category, fold_category_compact
from zonal.operators.indicators import breakdown
from zonal.operators.spatial import assign
from zonal.plans.common import ZONE_KEY, ZONES_CRS, city
from zonal.plans.gold import SCHOOL_REGIMES, SOCIAL_LAYERS
from zonal.session import run_folder

PROJECTED_CRS = 25830  # x/y columns of the layers: ETRS89 / UTM zone 30N


def spatial_join_within(spark: SparkSession, folder: str) -> DataFrame:
    """Every health facility with its own district label and the containing zone."""
    c = city(spark, folder)
    pts = c.layer("health_centres", ["coddistrit"]).withColumnRenamed("coddistrit", "declared_coddistrit")
    return assign(pts, c.index, "pos", ZONE_KEY).select(
        F.col("feature_id").alias("objectid"), "declared_coddistrit", ZONE_KEY)


def facility_zone_assignment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lookup of every facility of the six layers to its zone, written as a table."""
    c = city(spark, folder)
    table = c.assigned_all().select("layer", "feature_id", ZONE_KEY)
    path = out or f"{run_folder(spark, 'facility_zone_assignment')}/assignment"
    table.write.mode("overwrite").partitionBy("layer").parquet(path)
    return spark.read.parquet(path).select("layer", "feature_id", ZONE_KEY)


def unassigned_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities in no zone, with the reason: no usable geometry or outside."""
    c = city(spark, folder)
    a = c.assigned_all()
    return a.filter(F.col(ZONE_KEY).isNull()).select(
        "layer", "feature_id",
        F.when(F.col("pos").isNull(), "no_geometry").otherwise("outside").alias("reason"))


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assignments that found a zone (a facility in two zones appears twice)."""
    return facility_zone_assignment(spark, folder).filter(F.col(ZONE_KEY).isNotNull())


def declared_vs_spatial_district(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-count of the file's own district labels against containing zones."""
    j = spatial_join_within(spark, folder)
    return (j.groupBy("declared_coddistrit", ZONE_KEY).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("agree", F.coalesce(F.col("declared_coddistrit") == F.col(ZONE_KEY),
                                            F.lit(False))))


def align_crs(spark: SparkSession, folder: str) -> DataFrame:
    """Youth centres placed by their projected x/y, converted to the zones' CRS."""
    c = city(spark, folder)
    src = c.table("youth_centres")
    lon, lat = transform(F.col("x"), F.col("y"), PROJECTED_CRS, ZONES_CRS)
    pts = src.select(
        F.col(src.columns[0]).alias("objectid"),
        F.when(F.col("x").isNotNull() & F.col("y").isNotNull(),
               F.array(F.struct(lon.alias("x"), lat.alias("y")))).alias("pos"))
    return assign(pts, c.index, "pos", ZONE_KEY).select("objectid", ZONE_KEY)


def xy_geometry_disagreement(spark: SparkSession, folder: str, threshold_m: float = 100.0) -> DataFrame:
    """Youth centres whose x/y lie more than a threshold from their point."""
    c = city(spark, folder)
    lyr = c.layer("youth_centres", ["x", "y"])
    pt = lyr.filter((F.col("geom_type") == "Point") & F.col("pos").isNotNull()
                    & F.col("x").isNotNull() & F.col("y").isNotNull())
    gx, gy = transform(F.col("pos")[0]["x"], F.col("pos")[0]["y"], ZONES_CRS, PROJECTED_CRS)
    dist = F.sqrt((F.col("x") - gx) ** 2 + (F.col("y") - gy) ** 2)
    return (pt.select(F.col("feature_id").alias("objectid"), dist.alias("distance_m"))
            .filter(F.col("distance_m") > threshold_m))


def facilities_in_zones(spark: SparkSession, folder: str, pattern: str = "vilars del nord") -> DataFrame:
    """Health facilities in the zones whose name matches a pattern (any case)."""
    c = city(spark, folder)
    codes = c.zones.table.filter(F.col("nombre").rlike("(?iu)" + pattern)).select(ZONE_KEY)
    pts = c.layer("health_centres", ["nombre", "coddistrit"]).drop("coddistrit")
    j = assign(pts, c.index, "pos", ZONE_KEY)
    return j.join(codes, ZONE_KEY, "left_semi").select(
        F.col("feature_id").alias("objectid"), "nombre", ZONE_KEY)


def count_by_zone(spark: SparkSession, folder: str, layer: str = "youth_centres") -> DataFrame:
    """Rows of a layer per zone, for zones holding at least one."""
    return city(spark, folder).counts(layer)


def attach_counts(spark: SparkSession, folder: str, layer: str = "youth_centres") -> DataFrame:
    """Every zone with its count, NULL (not 0) where it has none."""
    c = city(spark, folder)
    return c.zones.table.select(ZONE_KEY).join(count_by_zone(spark, folder, layer), ZONE_KEY, "left")


def _social(spark: SparkSession, folder: str) -> DataFrame:
    c = city(spark, folder)
    counts = None
    for lyr in SOCIAL_LAYERS:
        part = c.counts(lyr).withColumn("layer", F.lit(lyr))
        counts = part if counts is None else counts.unionByName(part)
    return counts.groupBy(ZONE_KEY).agg(*[
        F.sum(F.when(F.col("layer") == lyr, F.col("n"))).cast("long").alias(col)
        for lyr, col in SOCIAL_LAYERS.items()])


def combine_layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Youth, elderly and civic counts of zones holding any of them; gaps 0."""
    s = _social(spark, folder)
    return s.select(ZONE_KEY, *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v)
                                for v in SOCIAL_LAYERS.values()])


def row_total_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Every zone: the three social counts (NULL when none) and their total."""
    c = city(spark, folder)
    s = c.zones.table.select(ZONE_KEY).join(_social(spark, folder), ZONE_KEY, "left")
    cols = list(SOCIAL_LAYERS.values())
    return s.withColumn("total", row_total(*[F.col(v) for v in cols])).select(ZONE_KEY, *cols, "total")


def _youth_with_population(spark: SparkSession, folder: str) -> DataFrame:
    c = city(spark, folder)
    counts = c.counts("youth_centres")
    return (c.zone_population.select(ZONE_KEY, F.col("Poblacion_2024").alias("pop"))
            .join(counts, ZONE_KEY, "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))


def rate_per_10k(spark: SparkSession, folder: str) -> DataFrame:
    """Youth centres per 10,000 inhabitants per zone (0 without population)."""
    d = _youth_with_population(spark, folder)
    return d.select(ZONE_KEY, "n", "pop", rate_per(F.col("n"), F.col("pop")).alias("rate"))


def rate_per_1000_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Youth centres per 1,000 inhabitants per zone (NULL without population)."""
    d = _youth_with_population(spark, folder)
    return d.select(ZONE_KEY, "n", "pop", rate_per_1000(F.col("n"), F.col("pop")).alias("rate"))


def _school_categories(spark: SparkSession, folder: str) -> DataFrame:
    """(zone, folded regime, n): raw values counted first, folded after."""
    c = city(spark, folder)
    a = c.assigned("schools", ["regimen"])
    raw = (a.filter(F.col(ZONE_KEY).isNotNull() & F.col("regimen").isNotNull())
           .groupBy(ZONE_KEY, "regimen").agg(F.count(F.lit(1)).alias("n")))
    return (raw.withColumn("regimen_norm", fold_category(F.col("regimen")))
            .groupBy(ZONE_KEY, "regimen_norm").agg(F.sum("n").cast("long").alias("num")))


def count_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Schools per zone and folded ownership regime."""
    return _school_categories(spark, folder)


def ensure_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The three expected regime count columns per zone, 0 when absent."""
    fine = _school_categories(spark, folder)
    return fine.groupBy(ZONE_KEY).agg(*[
        F.coalesce(F.sum(F.when(F.col("regimen_norm") == v, F.col("num"))), F.lit(0))
        .cast("long").alias(name) for v, name in SCHOOL_REGIMES.items()])


def category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per-zone tenure counts of dwellings, one column per folded tenure.

    Tenures without a letter fold to nothing; their column is SIN_CATEGORIA.
    """
    c = city(spark, folder)
    a = c.assigned("housing_units", ["uso"])
    raw = (a.filter(F.col(ZONE_KEY).isNotNull() & F.col("uso").isNotNull())
           .groupBy(ZONE_KEY, "uso").agg(F.count(F.lit(1)).alias("n")))
    folded = (raw.withColumn("uso", fold_category_compact(F.col("uso")))
              .groupBy(ZONE_KEY, "uso").agg(F.sum("n").alias("n")))
    return breakdown(folded, ZONE_KEY, "uso", {"": "SIN_CATEGORIA"}, keep_empty=True)

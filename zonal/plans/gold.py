"""Gold jobs: per-zone facility indicators written as GeoParquet.

Every gold job has the same shape: assign the layer's points to dissolved
zones (one broadcast join, counted map-side), aggregate once at the finest
grain needed, roll up to the zone, attach population and derive the rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.measures import row_total
from zonal.functions.text import fold_category, fold_category_compact
from zonal.operators.indicators import breakdown, population, rate, with_counts
from zonal.plans.common import ZONE_KEY, City, city
from zonal.session import cut_lineage, run_folder
from zonal.sources.geoparquet import write_geoparquet
from zonal.sources.tables import FACILITY_LAYERS

# Names of the breakdown columns for the known categories of each layer.
SCHOOL_REGIMES = {"PUBLICO": "num_publicos", "PRIVADO": "num_privados",
                  "CONCERTADO": "num_concertados"}
HOUSING_PROMOTERS = {"PUBLICA": "num_publicas", "PRIVADA": "num_privadas"}
HOUSING_TENURES = {"ALQUILER": "num_alquiler", "VENTA": "num_venta"}

# Short names of the layers in the combined indicator table.
LAYER_SHORT = {"health_centres": "health", "schools": "schools", "housing_units": "housing",
               "youth_centres": "youth", "elderly_centres": "elderly", "civic_centres": "civic"}


def _geometry(c: City) -> DataFrame:
    return c.zones.table.select(ZONE_KEY, "geometry")


def _write(df: DataFrame, spark: SparkSession, name: str, out: str | None) -> DataFrame:
    path = out or f"{run_folder(spark, name)}/{name}"
    write_geoparquet(df, path)
    return spark.read.parquet(path)


def zone_counts(c: City, layer: str) -> DataFrame:
    """(zone, n): rows of one layer inside each zone."""
    return c.counts(layer)


def gold_health_table(c: City) -> DataFrame:
    base = c.zone_population
    out = with_counts(base, zone_counts(c, "health_centres"), ZONE_KEY, "num_hospitales")
    out = out.withColumn("hospitales_por_10k", rate("num_hospitales"))
    return out.join(_geometry(c), ZONE_KEY, "left").select(
        ZONE_KEY, "nombre", "nombre_norm", "nombre_match", "Poblacion_2024",
        "num_hospitales", "hospitales_por_10k", "geometry")


def gold_health(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Health facilities per zone and per 10,000 inhabitants (GeoParquet)."""
    c = city(spark, folder)
    return _write(c.gold("health", gold_health_table), spark, "gold_health", out)


def _fine_counts(c: City, layer: str, cats: list[str]) -> DataFrame:
    """Counts per zone and raw category values: the finest grain, small."""
    assigned = c.assigned(layer, cats)
    fine = (assigned.filter(F.col(ZONE_KEY).isNotNull())
            .groupBy(ZONE_KEY, *cats).agg(F.count(F.lit(1)).alias("n")))
    return cut_lineage(fine)


def _folded(fine: DataFrame, cat: str, fold) -> DataFrame:
    """Fold the category on the aggregated rows only, then re-sum."""
    return (fine.withColumn("_v", fold(F.col(cat))).groupBy(ZONE_KEY, "_v")
            .agg(F.sum("n").alias("n")).withColumnRenamed("_v", cat))


def _per_zone_rows(c: City) -> DataFrame:
    """One row per zone and census match, population as a long."""
    return c.zones_population.select(ZONE_KEY, "nombre", population().alias("Poblacion_2024"))


def gold_schools_table(c: City) -> DataFrame:
    fine = _fine_counts(c, "schools", ["regimen"])
    total = fine.groupBy(ZONE_KEY).agg(F.sum("n").alias("n"))
    folded = _folded(fine, "regimen", fold_category)
    wide = breakdown(folded, ZONE_KEY, "regimen", SCHOOL_REGIMES, list(SCHOOL_REGIMES.values()))
    out = with_counts(_per_zone_rows(c), total, ZONE_KEY, "num_colegios")
    out = out.join(wide, ZONE_KEY, "left")
    cats = [x for x in wide.columns if x != ZONE_KEY]
    out = out.withColumns({k: F.when(F.col("num_colegios") > 0, F.coalesce(F.col(f"`{k}`"), F.lit(0)))
                           .cast("long") for k in cats})
    out = out.withColumn("colegios_por_10k", rate("num_colegios"))
    return out.join(_geometry(c), ZONE_KEY, "left").select(
        ZONE_KEY, "nombre", "Poblacion_2024", "num_colegios", *[f"`{k}`" for k in cats],
        "colegios_por_10k", "geometry")


def gold_schools(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Schools per zone, per 10,000 inhabitants, by folded ownership regime."""
    c = city(spark, folder)
    return _write(c.gold("schools", gold_schools_table), spark, "gold_schools", out)


def gold_housing_table(c: City) -> DataFrame:
    fine = _fine_counts(c, "housing_units", ["tipopromo", "uso"])
    total = fine.groupBy(ZONE_KEY).agg(F.sum("n").alias("n"))
    promo = breakdown(_folded(fine, "tipopromo", fold_category_compact), ZONE_KEY, "tipopromo",
                      HOUSING_PROMOTERS, list(HOUSING_PROMOTERS.values()))
    tenure = breakdown(_folded(fine, "uso", fold_category_compact), ZONE_KEY, "uso",
                       HOUSING_TENURES, list(HOUSING_TENURES.values()))
    # A value present in both breakdowns keeps one column per breakdown.
    clash = set(promo.columns) & set(tenure.columns) - {ZONE_KEY}
    tenure = tenure.select(ZONE_KEY, *[F.col(f"`{k}`").alias(f"{k}_uso" if k in clash else k)
                                       for k in tenure.columns if k != ZONE_KEY])
    out = with_counts(_per_zone_rows(c), total, ZONE_KEY, "num_viviendas")
    out = out.join(promo, ZONE_KEY, "left").join(tenure, ZONE_KEY, "left")
    cats = [k for k in promo.columns + tenure.columns if k != ZONE_KEY]
    out = out.withColumns({k: F.when(F.col("num_viviendas") > 0, F.coalesce(F.col(f"`{k}`"), F.lit(0)))
                           .cast("long") for k in cats})
    out = out.withColumn("viviendas_por_10k", rate("num_viviendas"))
    return out.join(_geometry(c), ZONE_KEY, "left").select(
        ZONE_KEY, "nombre", "Poblacion_2024", "num_viviendas", *[f"`{k}`" for k in cats],
        "viviendas_por_10k", "geometry")


def gold_housing(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Protected dwellings per zone, per 10,000, by promoter and by tenure."""
    c = city(spark, folder)
    return _write(c.gold("housing", gold_housing_table), spark, "gold_housing", out)


SOCIAL_LAYERS = {"youth_centres": "num_juv", "elderly_centres": "num_may",
                 "civic_centres": "num_gen"}


def combined_social_counts(c: City) -> DataFrame:
    """Zones holding a centre of any of the three layers; 0 for a missing layer.

    The three small count tables are stacked and folded with one conditional
    aggregate (instead of chained outer joins).
    """
    counts = None
    for lyr in SOCIAL_LAYERS:
        part = c.counts(lyr).withColumn("layer", F.lit(lyr))
        counts = part if counts is None else counts.unionByName(part)
    return counts.groupBy(ZONE_KEY).agg(*[
        F.coalesce(F.sum(F.when(F.col("layer") == lyr, F.col("n"))), F.lit(0)).cast("long").alias(col)
        for lyr, col in SOCIAL_LAYERS.items()])


def gold_social_centres_table(c: City) -> DataFrame:
    combined = combined_social_counts(c)
    out = _per_zone_rows(c).join(combined, ZONE_KEY, "left")
    out = out.withColumn("centros_totales", row_total(*[F.col(v) for v in SOCIAL_LAYERS.values()]))
    out = out.withColumn("centros_por_10k", rate("centros_totales"))
    return out.join(_geometry(c), ZONE_KEY, "left").select(
        ZONE_KEY, "nombre", "Poblacion_2024", *SOCIAL_LAYERS.values(), "centros_totales",
        "centros_por_10k", "geometry")


def gold_social_centres(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Youth, elderly and civic centres per zone, their total and rate."""
    c = city(spark, folder)
    return _write(c.gold("social", gold_social_centres_table), spark, "gold_social_centres", out)


def zone_point_counts_by_layer(spark: SparkSession, folder: str) -> DataFrame:
    """(layer, zone, n) for all six layers from one join over their union."""
    c = city(spark, folder)
    return c.all_counts.filter(F.col(ZONE_KEY).isNotNull()).select("layer", ZONE_KEY, "n")


def zone_indicators_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and per-10,000 rates of all six layers per zone, one pass."""
    c = city(spark, folder)
    counts = c.all_counts.filter(F.col(ZONE_KEY).isNotNull())
    wide = counts.groupBy(ZONE_KEY).agg(*[
        F.sum(F.when(F.col("layer") == lyr, F.col("n"))).alias(f"n_{LAYER_SHORT[lyr]}")
        for lyr in FACILITY_LAYERS])
    out = c.zone_population.select(ZONE_KEY, "Poblacion_2024").join(wide, ZONE_KEY, "left")
    names = [LAYER_SHORT[lyr] for lyr in FACILITY_LAYERS]
    out = out.withColumns({f"n_{n}": F.coalesce(F.col(f"n_{n}"), F.lit(0)).cast("long") for n in names})
    out = out.withColumns({f"r_{n}": rate(f"n_{n}") for n in names})
    return out.select(ZONE_KEY, "Poblacion_2024", *[f"n_{n}" for n in names],
                      *[f"r_{n}" for n in names])


def zones_with_population(spark: SparkSession, folder: str) -> DataFrame:
    """Zones with census population matched by cleaned name."""
    return city(spark, folder).zones_population.select(
        ZONE_KEY, "nombre", "nombre_norm", "nombre_match", "Poblacion_2024")

"""Analysis jobs over the gold tables: rankings, comparison, maps and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.measures import rate_per_1000
from zonal.functions.text import normalize_name
from zonal.operators.reports import color_classes, compare, mean_by_name, preview, rank_by, with_position
from zonal.plans.common import ZONE_KEY, city
from zonal.plans.gold import (gold_health_table, gold_housing_table, gold_schools_table,
                              gold_social_centres_table)
from zonal.session import cut_lineage, run_folder
from zonal.sources.geojson import feature, multipolygon_from_wkb, write_feature_collections
from zonal.sources.tables import FACILITY_LAYERS, ZONE_TABLE

# Reference SQL (DuckDB) for the table checks; tests compare the Spark jobs
# with these over the same tables.
DISTINCT_HOUSING_ROWS_SQL = r"""
SELECT DISTINCT * FROM housing_units
"""

DISTINCT_SCHOOL_REGIMES_SQL = r"""
SELECT DISTINCT regimen FROM schools
"""

FIRST_TEN_HOUSING_ROWS_SQL = r"""
SELECT * FROM housing_units ORDER BY id LIMIT 10
"""


# The colour column of each gold table on the map.
MAP_VALUES = {"health": "hospitales_por_10k", "schools": "colegios_por_10k",
              "housing": "num_viviendas", "social": "centros_totales"}


def _gold(spark: SparkSession, folder: str, which: str) -> DataFrame:
    c = city(spark, folder)
    build = {"health": gold_health_table, "schools": gold_schools_table,
             "housing": gold_housing_table, "social": gold_social_centres_table}[which]
    return c.gold(which, build)


def mean_by_name_of(spark: SparkSession, folder: str, table: str = "housing",
                    column: str = "num_publicas") -> DataFrame:
    """Mean of a gold measure per zone name as stored."""
    return mean_by_name(_gold(spark, folder, table), column)


def multi_mean(spark: SparkSession, folder: str, table: str = "schools",
               column: str = "num_publicos") -> DataFrame:
    """Means of a gold measure and of population per zone name, one pass."""
    g = _gold(spark, folder, table)
    return (g.filter(F.col("nombre").isNotNull()).groupBy("nombre")
            .agg(F.avg(F.col(column).cast("double")).alias("mean_value"),
                 F.avg(F.col("Poblacion_2024").cast("double")).alias("mean_population")))


def zone_ranking(spark: SparkSession, folder: str, table: str = "health",
                 column: str = "hospitales_por_10k") -> DataFrame:
    """Zone names by mean indicator, highest first, with positions."""
    return rank_by(mean_by_name(_gold(spark, folder, table), column)).select(
        "nombre", "value", "position")


def zone_ranking_per_1000(spark: SparkSession, folder: str, table: str = "schools",
                          column: str = "num_publicos") -> DataFrame:
    """Zone names by mean count per 1,000 mean inhabitants, highest first."""
    g = _gold(spark, folder, table)
    means = (g.filter(F.col("nombre").isNotNull()).groupBy("nombre")
             .agg(F.avg(F.col(column).cast("double")).alias("_v"),
                  F.avg(F.col("Poblacion_2024").cast("double")).alias("_p")))
    ranked = rank_by(means.withColumn("value", rate_per_1000(F.col("_v"), F.col("_p"))))
    return ranked.select("nombre", "value", "position")


def sort_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Health gold rows by zone code as text ('10' before '2'), NULL last."""
    g = _gold(spark, folder, "health").select(ZONE_KEY, "nombre")
    return with_position(g, F.asc_nulls_last(ZONE_KEY)).select(ZONE_KEY, "nombre", "position")


def sort_by_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Housing gold rows by dwelling rate, highest first."""
    g = _gold(spark, folder, "housing").select(ZONE_KEY, "nombre", "viviendas_por_10k")
    return with_position(g, F.desc_nulls_last("viviendas_por_10k"), F.asc_nulls_last("nombre"),
                         F.asc_nulls_last(ZONE_KEY))


def choropleth_classes(spark: SparkSession, folder: str, classes: int = 6) -> DataFrame:
    """Six equal-width colour classes of the health rate."""
    g = _gold(spark, folder, "health").select(ZONE_KEY, F.col("hospitales_por_10k").alias("value"))
    return color_classes(g, F.col("value"), classes).select(ZONE_KEY, "value", "color_class")


def map_layer(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Map rows of the four gold tables with a colour class per layer,
    also written as one GeoJSON FeatureCollection file per layer."""
    parts = []
    for layer, col in MAP_VALUES.items():
        g = _gold(spark, folder, layer)
        parts.append(g.select(F.lit(layer).alias("layer"),
                              F.col(ZONE_KEY).cast("string").alias("coddistrit_str"),
                              "nombre", "Poblacion_2024", F.col(col).cast("double").alias("value"),
                              "geometry"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = cut_lineage(color_classes(rows, F.col("value"), 6, by="layer"))
    feats = rows.select("layer", feature(multipolygon_from_wkb(F.col("geometry")), {
        "coddistrit_str": F.col("coddistrit_str"), "nombre": F.col("nombre"),
        "Poblacion_2024": F.col("Poblacion_2024"), "value": F.col("value"),
        "color_class": F.col("color_class")}).alias("feature"))
    path = out or f"{run_folder(spark, 'map_layer')}/map"
    write_feature_collections(feats, path, group_col="layer")
    return rows.select("layer", "coddistrit_str", "nombre", "Poblacion_2024", "value",
                       "color_class", "geometry")


def geojson_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Health gold rows as GeoJSON features, written as FeatureCollections."""
    g = _gold(spark, folder, "health")
    feats = cut_lineage(g.select(ZONE_KEY, feature(multipolygon_from_wkb(F.col("geometry")), {
        "coddistrit": F.col(ZONE_KEY), "coddistrit_str": F.col(ZONE_KEY).cast("string"),
        "nombre": F.col("nombre"), "Poblacion_2024": F.col("Poblacion_2024"),
        "num_hospitales": F.col("num_hospitales"),
        "hospitales_por_10k": F.col("hospitales_por_10k")}).alias("feature")))
    path = out or f"{run_folder(spark, 'geojson_export')}/health"
    write_feature_collections(feats, path)
    return feats


def service_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The four per-10,000 rates side by side per zone name (mean per name)."""
    tables = [mean_by_name(_gold(spark, folder, t), col, alias=col) for t, col in
              [("social", "centros_por_10k"), ("housing", "viviendas_por_10k"),
               ("schools", "colegios_por_10k"), ("health", "hospitales_por_10k")]]
    return compare(tables, "nombre")


def coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per layer: rows, assigned rows, zones with population or facilities, totals."""
    c = city(spark, folder)
    per_layer = c.all_counts.groupBy("layer").agg(
        F.coalesce(F.sum(F.when(F.col(ZONE_KEY).isNull(), F.col("n"))), F.lit(0)).alias("_unassigned"),
        F.coalesce(F.sum(F.when(F.col(ZONE_KEY).isNotNull(), F.col("n"))), F.lit(0)).alias("total_facilities"),
        F.count(ZONE_KEY).alias("n_zones_with_facilities"))
    pop = c.zone_population.agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.count_if(F.col("Poblacion_2024") > 0).alias("n_zones_with_population"),
        F.coalesce(F.sum("Poblacion_2024"), F.lit(0)).alias("total_population")).first()
    rows = None
    for name in FACILITY_LAYERS:
        cnt = c.table(name).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("layer", F.lit(name))
        rows = cnt if rows is None else rows.unionByName(cnt)
    out = rows.join(per_layer, "layer", "left")
    return out.select(
        "layer", F.col("n_rows").cast("long"),
        (F.col("n_rows") - F.coalesce("_unassigned", F.lit(0))).cast("long").alias("n_assigned"),
        F.lit(pop["n_zones"]).cast("long").alias("n_zones"),
        F.lit(pop["n_zones_with_population"]).cast("long").alias("n_zones_with_population"),
        F.coalesce("n_zones_with_facilities", F.lit(0)).cast("long").alias("n_zones_with_facilities"),
        F.coalesce("total_facilities", F.lit(0)).cast("long").alias("total_facilities"),
        F.lit(pop["total_population"]).cast("long").alias("total_population"))


def global_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Run checks: health rows, beds, zones, assigned facilities, population."""
    c = city(spark, folder)
    h = c.table("health_centres").agg(
        F.count(F.lit(1)).alias("n_health_rows"),
        F.coalesce(F.sum("camas"), F.lit(0)).cast("long").alias("total_camas"))
    g = _gold(spark, folder, "health").agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.coalesce(F.sum("num_hospitales"), F.lit(0)).cast("long").alias("total_hospitales"),
        F.coalesce(F.sum("Poblacion_2024"), F.lit(0)).cast("long").alias("total_poblacion"))
    hr, gr = h.first(), g.first()
    return spark.createDataFrame(
        [(hr["n_health_rows"], hr["total_camas"], gr["n_zones"], gr["total_hospitales"],
          gr["total_poblacion"])],
        "n_health_rows bigint, total_camas bigint, n_zones bigint, total_hospitales bigint, "
        "total_poblacion bigint")


def conditional_counts(spark: SparkSession, folder: str, code: str = "17") -> DataFrame:
    """Assigned facilities, those and the pieces of one zone, zones with
    population or facilities."""
    from zonal.plans.assignments import spatial_join_within
    c = city(spark, folder)
    j = spatial_join_within(spark, folder).agg(
        F.count(ZONE_KEY).alias("n_assigned"),
        F.count_if(F.col(ZONE_KEY) == code).alias("n_in_code")).first()
    p = c.table(ZONE_TABLE).agg(F.count_if(F.col(ZONE_KEY) == code).alias("n")).first()
    g = _gold(spark, folder, "health").agg(
        F.count_if(F.col("Poblacion_2024") > 0).alias("p"),
        F.count_if(F.col("num_hospitales") > 0).alias("f")).first()
    return spark.createDataFrame(
        [(j["n_assigned"], j["n_in_code"], p["n"], g["p"], g["f"])],
        "n_assigned bigint, n_in_code bigint, n_pieces_code bigint, n_with_population bigint, "
        "n_with_facilities bigint")


def table_preview(spark: SparkSession, folder: str, table: str = "housing_units",
                  n: int = 10) -> DataFrame:
    """The first ``n`` rows of a table by its key."""
    df = city(spark, folder).table(table)
    return preview(df, df.columns[0], n)


def distinct_rows(spark: SparkSession, folder: str, table: str = "housing_units") -> DataFrame:
    """One copy of each distinct row (rows repeated verbatim collapse)."""
    return city(spark, folder).table(table).distinct()


def distinct_values(spark: SparkSession, folder: str, table: str = "schools",
                    column: str = "regimen") -> DataFrame:
    """Distinct raw values of a column, NULL included."""
    return city(spark, folder).table(table).select(column).distinct()


def name_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Zone names and cleaned census names side by side, matched or not."""
    c = city(spark, folder)
    zones = c.zones.table.select(ZONE_KEY, normalize_name(F.col("nombre")).alias("nombre_match"))
    census = c.census().select(F.col("Distrito").alias("census_label"),
                               F.col("nombre_match").alias("census_match"))
    j = zones.join(census, zones["nombre_match"] == census["census_match"], "full")
    return j.select(ZONE_KEY, "nombre_match", "census_label", "census_match",
                    (F.col(ZONE_KEY).isNotNull() & F.col("census_match").isNotNull()).alias("matched"))

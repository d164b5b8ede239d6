"""Comparisons between years and between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.operators.indicators import first_census_match, population, rate, zones_with_population
from zonal.operators.neighbours import against_neighbours, linked_groups, sharing_a_line
from zonal.operators.reports import inequality
from zonal.operators.temporal import as_of
from zonal.plans.common import ZONE_KEY, City, city
from zonal.session import cut_lineage
from zonal.sources.census import clean_census, silver_census
from zonal.sources.tables import CENSUS_TABLE, FACILITY_LAYERS

CENSUS_YEARS = (2023, 2024)
# Outlines of zones are compared in cells of about 1 km; 0.1 mm apart is the same line.
CELL_DEGREES, SAME_LINE_DEGREES = 0.01, 1e-9


def housing_change_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Protected dwellings per 10,000 inhabitants of each zone at both censuses, and the change.

    A dwelling counts from the first census (1 January, UTC) after it qualified;
    those without a date never do.  Without inhabitants at either census the
    change is NULL.
    """
    c = city(spark, folder)
    people = [f"Poblacion_{y}" for y in CENSUS_YEARS]
    zones = first_census_match(zones_with_population(c.zones.table, c.census(), ZONE_KEY, people), ZONE_KEY)
    qualified = {f"viviendas_{y}": F.col("fecha_calif") < F.lit(f"{y}-01-01T00:00:00Z").cast("timestamp")
                 for y in CENSUS_YEARS}
    counts = c.assigned("housing_units", ["fecha_calif"]).filter(F.col(ZONE_KEY).isNotNull()) \
        .groupBy(ZONE_KEY).agg(*(F.count_if(before).alias(name) for name, before in qualified.items()))
    out = zones.select(ZONE_KEY, *(population(F.col(p)).alias(p) for p in people)) \
        .join(counts, ZONE_KEY, "left").fillna(0, list(qualified))
    out = out.withColumns({f"por_10k_{y}": rate(f"viviendas_{y}", f"Poblacion_{y}") for y in CENSUS_YEARS})
    first, last = CENSUS_YEARS
    inhabited = (F.col(f"Poblacion_{first}") != 0) & (F.col(f"Poblacion_{last}") != 0)
    return out.select(ZONE_KEY, *people, *qualified, *(f"por_10k_{y}" for y in CENSUS_YEARS),
                      F.when(inhabited, F.col(f"por_10k_{last}") - F.col(f"por_10k_{first}")).alias("cambio"))


def _served(c: City) -> DataFrame:
    """``n`` facilities and ``p`` inhabitants for every layer and zone."""
    zones = c.zone_population.select(ZONE_KEY, F.col("Poblacion_2024").alias("p"),
                                     F.explode(F.array(*map(F.lit, FACILITY_LAYERS))).alias("layer"))
    return zones.join(c.all_counts, ["layer", ZONE_KEY], "left").fillna(0, ["n"])


def service_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """Gini coefficient of each facility layer over the zones' inhabitants, with the least and best served zone."""
    layers = spark.createDataFrame([(name,) for name in FACILITY_LAYERS], "layer string")
    return layers.join(inequality(_served(city(spark, folder)), ZONE_KEY), "layer", "left").fillna(0, ["n_zones"])


def underserved_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each layer's rate in every inhabited zone beside its neighbours', and clusters of under-served zones.

    ``p_value`` says how often chance alone would leave the neighbours as badly served.
    A zone is under-served where it has fewer facilities per inhabitant than the city.
    """
    c = city(spark, folder)
    served = cut_lineage(_served(c).filter("p > 0"))
    pairs = cut_lineage(sharing_a_line(c.zones.edges, ZONE_KEY, CELL_DEGREES, SAME_LINE_DEGREES))
    rates = against_neighbours(served.select("layer", ZONE_KEY, (F.col("n") / (F.col("p") / 10_000)).alias("value")), pairs, "layer", ZONE_KEY)
    total = served.groupBy("layer").agg(F.sum("n").alias("all_n"), F.sum("p").alias("all_p"))
    exact = "decimal(19,0)"
    fewer = F.col("n").cast(exact) * F.col("all_p").cast(exact) < F.col("all_n").cast(exact) * F.col("p").cast(exact)
    members = served.join(total, "layer").filter(fewer).select("layer", ZONE_KEY)
    return rates.join(linked_groups(members, pairs, "layer", ZONE_KEY), ["layer", ZONE_KEY], "left").select(
        "layer", ZONE_KEY, F.col("value").alias("por_10k"), "n_neighbours", F.col("neighbour_mean").alias("neighbour_por_10k"),
        "p_value", "cluster")


def housing_with_census(spark: SparkSession, folder: str) -> DataFrame:
    """Every dwelling with its zone's population at the census valid when it qualified.

    A workbook is the census of 1 January (UTC) of the year in its name, valid until the next.
    Dwellings without a date, or from before the first census, have none; zones that a
    census doesn't name have no inhabitants.
    """
    c = city(spark, folder)
    date = F.make_date(F.regexp_extract("workbook", r"(\d{4})", 1).cast("int"), F.lit(1), F.lit(1))
    census = clean_census(silver_census(c.table(CENSUS_TABLE), None)).withColumn("census_date", date)
    dates = census.select("census_date", F.to_timestamp(F.concat(F.date_format("census_date", "yyyy-MM-dd"), F.lit("T00:00:00Z"))).alias("since")).distinct()
    names = c.zones.table.select(ZONE_KEY, F.col("nombre"))
    matched = zones_with_population(names, census.select("nombre_match", "Poblacion_2024", "row_num", "census_date"), ZONE_KEY,
                                    ["Poblacion_2024", "census_date"])
    people = matched.filter("census_date is not null").groupBy(ZONE_KEY, "census_date") \
        .agg(F.min_by(F.struct("Poblacion_2024"), "_census_row")["Poblacion_2024"].alias("Poblacion_2024"))
    homes = c.assigned("housing_units", ["fecha_calif"]).select(F.col("feature_id").alias("id"), ZONE_KEY, "fecha_calif")
    dated = as_of(homes, "fecha_calif", dates, "since").withColumn("census_date", F.col("version.census_date"))
    known = F.col("census_date").isNotNull() & F.col(ZONE_KEY).isNotNull()
    return dated.join(people, [ZONE_KEY, "census_date"], "left").select(
        "id", ZONE_KEY, "fecha_calif", "census_date", F.when(known, population()).alias("poblacion"))

"""Jobs exposing the cleaning steps on their own inputs (for spot checks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.geometry import describe, geojson_geometry, geometry_to_wkb, wkb_to_geometry
from zonal.functions.measures import fill_and_cast
from zonal.functions.text import (apply_aliases, coerce_numeric, fold_category, fold_category_compact,
                                  is_footnote, normalize_name, parse_percent, strip_ordinal)
from zonal.operators.dissolve import assemble_polygons, boundary_edges
from zonal.plans.common import ZONE_KEY, city
from zonal.session import cut_lineage, run_folder
from zonal.sources.census import silver_census
from zonal.sources.geoparquet import write_geoparquet
from zonal.sources.tables import CENSUS_TABLE, ZONE_TABLE


# Reference SQL (DuckDB) for the cleaning steps; tests compare the Spark
# jobs with these over the same tables.
ZONE_NAMES_NORMALISED_SQL = r"""
SELECT piece_id, nombre, regexp_replace(upper(nombre), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS nombre_norm
FROM district_pieces
"""

CENSUS_NAMES_WITHOUT_ORDINAL_SQL = r"""
SELECT c1 AS Distrito, regexp_replace(upper(regexp_replace(c1, '^[\s\x{00A0}]*[0-9]+\.[\s\x{00A0}]*', '')), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS nombre_norm
FROM padron_cells
WHERE workbook = 'padro_districtes_2024.xlsx' AND sheet = '6' AND row_num >= 4 AND c1 IS NOT NULL
"""

CENSUS_NAMES_ALIASED_SQL = r"""
SELECT Distrito, nombre_norm, CASE WHEN nombre_norm = 'SAÏDELL' THEN 'SAIDELL' WHEN nombre_norm = 'SANT MARTÍ' THEN 'SANT MARTI' WHEN nombre_norm = 'VILARS MARÍTIMS' THEN 'VILARS MARITIMS' WHEN nombre_norm = 'ALGUERÓS' THEN 'ALGUEROS' WHEN nombre_norm = 'VILES DEL NORD' THEN 'VILARS DEL NORD' WHEN nombre_norm = 'VILES DE PONENT' THEN 'VILARS DE PONENT' WHEN nombre_norm = 'VILES DEL SUD' THEN 'VILARS DEL SUD' ELSE nombre_norm END AS nombre_match
FROM (
  SELECT c1 AS Distrito, regexp_replace(upper(regexp_replace(c1, '^[\s\x{00A0}]*[0-9]+\.[\s\x{00A0}]*', '')), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS nombre_norm
  FROM padron_cells
  WHERE workbook = 'padro_districtes_2024.xlsx' AND sheet = '6' AND row_num >= 4 AND c1 IS NOT NULL
)
"""

CENSUS_C3_NUMBERS_SQL = r"""
SELECT workbook, sheet, row_num, TRY_CAST(NULLIF(regexp_extract(c3, '^[\s\x{00A0}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\x{00A0}]*$', 1), '') AS DOUBLE) AS value FROM padron_cells
"""

CENSUS_C6_PERCENT_SQL = r"""
SELECT workbook, sheet, row_num, TRY_CAST(NULLIF(regexp_extract(replace(replace(c6, '%', ''), 'nan', ''), '^[\s\x{00A0}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\x{00A0}]*$', 1), '') AS DOUBLE) AS value FROM padron_cells
"""

NON_FOOTNOTE_CENSUS_ROWS_SQL = r"""
SELECT workbook, sheet, row_num, c1 FROM padron_cells
WHERE c1 IS NULL OR NOT (strpos(c1, 'Nota:') > 0 OR strpos(c1, 'Fuente:') > 0)
"""

PIECES_OF_ZONE_17_SQL = r"""
SELECT piece_id, coddistrit, nombre FROM district_pieces WHERE coddistrit = '17'
"""


def normalize_zone_names(spark: SparkSession, folder: str) -> DataFrame:
    """Zone names upper-cased with outer white space removed, accents kept."""
    p = city(spark, folder).table(ZONE_TABLE)
    return p.select("piece_id", "nombre", normalize_name(F.col("nombre")).alias("nombre_norm"))


def strip_census_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    """Census labels without their ordinal prefix, normalised."""
    s = silver_census(city(spark, folder).table(CENSUS_TABLE))
    return s.select("Distrito", strip_ordinal(F.col("Distrito")).alias("nombre_norm"))


def census_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Census names with known alternative spellings replaced."""
    s = strip_census_ordinals(spark, folder)
    return s.withColumn("nombre_match", apply_aliases(F.col("nombre_norm")))


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return city(spark, folder).table(CENSUS_TABLE)


def coerce_census_numbers(spark: SparkSession, folder: str, column: str = "c3") -> DataFrame:
    """A census column parsed as numbers; unparsable text is NULL."""
    return _cells(spark, folder).select("workbook", "sheet", "row_num",
                                        coerce_numeric(F.col(column)).alias("value"))


def parse_census_percent(spark: SparkSession, folder: str, column: str = "c6") -> DataFrame:
    """The year-on-year change column parsed, percent sign dropped, not divided."""
    return _cells(spark, folder).select("workbook", "sheet", "row_num",
                                        parse_percent(F.col(column)).alias("value"))


def drop_footnotes(spark: SparkSession, folder: str) -> DataFrame:
    """Census rows that are not footnotes; rows without a label are kept."""
    return (_cells(spark, folder).filter(~is_footnote(F.col("c1")))
            .select("workbook", "sheet", "row_num", "c1"))


def fold_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """School regimes folded to A-Z and spaces."""
    s = city(spark, folder).table("schools")
    return s.select("objectid", fold_category(F.col("regimen")).alias("regimen_norm"))


def fold_housing_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Promoter type and tenure folded to bare A-Z."""
    h = city(spark, folder).table("housing_units")
    return h.select("id", fold_category_compact(F.col("tipopromo")).alias("tipopromo_norm"),
                    fold_category_compact(F.col("uso")).alias("uso_norm"))


def fill_population(spark: SparkSession, folder: str) -> DataFrame:
    """Zone population as a long, 0 when missing."""
    z = city(spark, folder).zones_population
    return z.select(ZONE_KEY, fill_and_cast(F.col("Poblacion_2024")).alias("Poblacion_2024"))


def filter_by_code(spark: SparkSession, folder: str, code: str = "17") -> DataFrame:
    """Raw zone pieces of one code, before any merge."""
    p = city(spark, folder).table(ZONE_TABLE)
    return p.filter(F.col(ZONE_KEY) == code).select("piece_id", ZONE_KEY, "nombre")


def filter_by_name(spark: SparkSession, folder: str, pattern: str = "vilars") -> DataFrame:
    """Dissolved zones whose name matches a pattern regardless of case."""
    z = city(spark, folder).zones.table
    return z.filter(F.col("nombre").rlike("(?iu)" + pattern)).select(ZONE_KEY, "nombre")


def dissolve_zones(spark: SparkSession, folder: str) -> DataFrame:
    """One row per zone: union of its pieces, first non-NULL attributes."""
    return city(spark, folder).zones.table.select(
        ZONE_KEY, "nombre", "etiqueta", "superficie_ha", "n_polygons", "n_holes", "area", "geometry")


def catchment_areas(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catchment: the union of its pieces in their own coordinates (metres)."""
    pieces = city(spark, folder).table("catchment_pieces").filter("catchment_id is not null")
    shapes = cut_lineage(pieces.select("catchment_id", geometry_to_wkb(geojson_geometry(F.col("geometry"))).alias("geometry")))
    areas = assemble_polygons(boundary_edges(shapes, "catchment_id"), "catchment_id")
    return pieces.groupBy("catchment_id").agg(F.count_distinct("piece_id").alias("n_pieces")) \
        .join(areas, "catchment_id", "left") \
        .select("catchment_id", "n_pieces", F.coalesce("area", F.lit(0.0)).alias("area"),
                *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_polygons", "n_holes")), "geometry")


def geoparquet_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Dissolved zones written as GeoParquet and read back."""
    z = city(spark, folder).zones.table.select(ZONE_KEY, "nombre", "geometry")
    path = out or f"{run_folder(spark, 'geoparquet_sink')}/zones"
    write_geoparquet(z, path)
    return spark.read.parquet(path).select(ZONE_KEY, "nombre", "geometry")


def decode_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Zone pieces' WKB decoded and described: type, parts, rings, box, area."""
    p = city(spark, folder).table(ZONE_TABLE)
    g = p.select("piece_id", wkb_to_geometry(F.col("geometry")).alias("g"))
    d = describe(F.col("g"))
    return g.select("piece_id", *[F.when(F.col("g").isNotNull(), v).alias(k) for k, v in d.items()])

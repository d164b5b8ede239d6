"""Shared inputs of the jobs over one folder of city tables.

Zones are dissolved and indexed once per version of their table, then reused
by every job: the zone side is a small dimension, the point layers are the
facts.  Everything else is read anew by each job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.crs import transform_positions
from zonal.operators.dissolve import Zones, dissolve
from zonal.operators.indicators import first_census_match, population, zones_with_population
from zonal.operators.spatial import ZoneIndex, assign, build_index
from zonal.session import cut_lineage, file_stamps
from zonal.sources.census import clean_census, silver_census
from zonal.sources.tables import (CENSUS_TABLE, FACILITY_LAYERS, ZONE_TABLE, read_layer,
                                  read_silver_layer, read_table, table_path)

ZONE_KEY = "coddistrit"
ZONES_CRS = 4326   # zone polygons are stored in lon/lat
LAYERS_CRS = 4326  # GeoJSON geometry without a crs member is lon/lat (RFC 7946)

# Zones and index by application and by the files of the zone table.
_ZONES: dict[tuple, tuple[Zones, ZoneIndex]] = {}


class City:
    """Tables of one folder, with the zone dimension built on first use.

    By default point layers and census cells are read from the folder's raw
    tables.  With ``silver`` (a folder written by the silver jobs) the point
    layers come from the silver GeoParquet tables and the census from the
    silver census table instead.
    """

    def __init__(self, spark: SparkSession, folder: str, silver: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.silver = silver.rstrip("/") if silver else None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def zones(self) -> Zones:
        """Dissolved zones (key, attributes, counts, area, WKB union)."""
        return self._zones_and_index[0]

    @cached_property
    def index(self) -> ZoneIndex:
        return self._zones_and_index[1]

    @cached_property
    def _zones_and_index(self) -> tuple[Zones, ZoneIndex]:
        stamps = file_stamps(self.spark, table_path(self.folder, ZONE_TABLE))
        key = (self.spark.sparkContext.applicationId, stamps)
        if key not in _ZONES:
            zones = dissolve(self.table(ZONE_TABLE), by=ZONE_KEY, materialize=True)
            _ZONES[key] = zones, build_index(zones.edges, ZONE_KEY)
        return _ZONES[key]

    def census(self, workbook: str | None = None) -> DataFrame:
        """Cleaned census rows (footnotes dropped, names ready to match)."""
        if self.silver:
            return clean_census(self.spark.read.parquet(f"{self.silver}/silver_census"))
        cells = self.table(CENSUS_TABLE)
        return clean_census(silver_census(cells) if workbook is None
                            else silver_census(cells, workbook))

    @cached_property
    def zones_population(self) -> DataFrame:
        """One row per zone and matching census row (NULL population if none)."""
        return cut_lineage(zones_with_population(self.zones.table, self.census(), ZONE_KEY))

    @cached_property
    def zone_population(self) -> DataFrame:
        """One row per zone: first census match by sheet row, as a long."""
        first = first_census_match(self.zones_population, ZONE_KEY)
        return first.select(ZONE_KEY, "nombre", "nombre_norm", "nombre_match",
                            population().alias("Poblacion_2024"))

    def layer(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """A point layer with its positions in the zones' CRS."""
        if self.silver:
            df = read_silver_layer(self.spark, f"{self.silver}/silver_{name}", name, columns)
        else:
            df = read_layer(self.spark, self.folder, name, columns)
        return df.withColumn("pos", transform_positions(F.col("pos"), LAYERS_CRS, ZONES_CRS))

    def assigned(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Rows of a point layer with the containing zone (NULL if none)."""
        return assign(self.layer(name, columns), self.index, "pos", ZONE_KEY)

    def counts(self, name: str) -> DataFrame:
        """(zone, n) for one layer, computed once per City."""
        memo = self.__dict__.setdefault("_counts", {})
        if name not in memo:
            every = self.__dict__.get("_all_counts")
            if every is not None:
                memo[name] = (every.filter((F.col("layer") == name) & F.col(ZONE_KEY).isNotNull())
                              .select(ZONE_KEY, "n"))
            else:
                memo[name] = cut_lineage(layer_counts(self.assigned(name)).select(ZONE_KEY, "n"))
        return memo[name]

    @property
    def all_counts(self) -> DataFrame:
        """(layer, zone, n) for every layer, unassigned rows under a NULL
        zone: the finest grain of the counting jobs, one pass over all layers."""
        if "_all_counts" not in self.__dict__:
            counts = (self.assigned_all().groupBy("layer", ZONE_KEY)
                      .agg(F.count(F.lit(1)).alias("n")))
            self.__dict__["_all_counts"] = cut_lineage(counts)
            self.__dict__.setdefault("_counts", {}).clear()
        return self.__dict__["_all_counts"]

    def gold(self, name: str, build) -> DataFrame:
        """A gold table, built once per City."""
        memo = self.__dict__.setdefault("_gold", {})
        if name not in memo:
            memo[name] = cut_lineage(build(self))
        return memo[name]

    def assigned_all(self, names: list[str] | None = None) -> DataFrame:
        """All layers in one pass: one union of scans, one join."""
        names = names or FACILITY_LAYERS
        pts = None
        for n in names:
            df = self.layer(n)
            pts = df if pts is None else pts.unionByName(df)
        return assign(pts, self.index, "pos", ZONE_KEY)


def city(spark: SparkSession, folder: str) -> City:
    """The tables of a folder as they are now."""
    return City(spark, folder)


def layer_counts(assigned: DataFrame) -> DataFrame:
    """(layer, zone, n) over assigned rows; map-side partial counts first."""
    return (assigned.filter(F.col(ZONE_KEY).isNotNull())
            .groupBy("layer", ZONE_KEY).agg(F.count(F.lit(1)).alias("n")))

"""Rebuilding every output in dependency order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.operators.reports import compare, mean_by_name
from zonal.plans.common import City
from zonal.plans.gold import (gold_health_table, gold_housing_table, gold_schools_table,
                              gold_social_centres_table)
from zonal.plans.silver import silver_census, silver_geo_layers
from zonal.session import run_folder
from zonal.sources.geoparquet import write_geoparquet
from zonal.sources.tables import FACILITY_LAYERS

GOLD_JOBS = [("gold_health", gold_health_table, "hospitales_por_10k"),
             ("gold_schools", gold_schools_table, "colegios_por_10k"),
             ("gold_housing", gold_housing_table, "viviendas_por_10k"),
             ("gold_social_centres", gold_social_centres_table, "centros_por_10k")]


def refresh_all(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Silver layers and census, then the four gold tables from the silver
    tables, then the comparison from the gold tables; one row per table
    written, counted after reading it back.  Re-running replaces every table.
    """
    root = out or run_folder(spark, "refresh_all")
    written: list[tuple[str, int]] = []

    silver_geo_layers(spark, folder, out=root)
    for name in FACILITY_LAYERS:
        written.append((f"silver_{name}", spark.read.parquet(f"{root}/silver_{name}").count()))
    silver_census(spark, folder, out=f"{root}/silver_census")
    written.append(("silver_census", spark.read.parquet(f"{root}/silver_census").count()))

    c = City(spark, folder, silver=root)
    rates = []
    for name, build, rate_col in GOLD_JOBS:
        path = f"{root}/{name}"
        write_geoparquet(build(c), path)
        gold = spark.read.parquet(path)
        written.append((name, gold.count()))
        rates.append((rate_col, gold))

    order = ["centros_por_10k", "viviendas_por_10k", "colegios_por_10k", "hospitales_por_10k"]
    by_col = dict(rates)
    comparison = compare([mean_by_name(by_col[col], col, alias=col) for col in order], "nombre")
    comparison.write.mode("overwrite").parquet(f"{root}/service_comparison")
    written.append(("service_comparison", spark.read.parquet(f"{root}/service_comparison").count()))
    return spark.createDataFrame(written, "output string, n_rows bigint").select(
        "output", F.col("n_rows").cast("long"))

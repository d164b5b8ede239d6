"""Per-zone indicators: population, counts, category breakdowns and rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonal.functions.measures import fill_and_cast, rate_per
from zonal.functions.text import normalize_name


def zones_with_population(zones: DataFrame, census: DataFrame, key: str = "coddistrit",
                          measures: Sequence[str] = ("Poblacion_2024",)) -> DataFrame:
    """Attach census population, or other ``measures``, to zones by cleaned name.

    ``census`` is the cleaned census (``nombre_match``, the measures,
    ``row_num``).  One row per zone and matching census row; one row with
    NULL population for a zone without a match (names compare exactly;
    NULL never matches).  The census is tiny: adaptive execution turns the
    join into a broadcast once its measured size is known.
    """
    z = zones.select(key, "nombre", normalize_name(F.col("nombre")).alias("nombre_norm"))
    z = z.withColumn("nombre_match", F.col("nombre_norm"))
    c = census.select(F.col("nombre_match").alias("_cm"), *measures,
                      F.col("row_num").alias("_census_row"))
    return z.join(c, z["nombre_match"] == c["_cm"], "left").drop("_cm")


def first_census_match(zwp: DataFrame, key: str = "coddistrit") -> DataFrame:
    """One row per zone: the matching census row that comes first in the sheet."""
    w = Window.partitionBy(key).orderBy(F.asc_nulls_last("_census_row"))
    return zwp.withColumn("_k", F.row_number().over(w)).filter("_k = 1").drop("_k")


def with_counts(base: DataFrame, counts: DataFrame, key: str, name: str,
                fill: bool = True) -> DataFrame:
    """Left-join a ``(key, n)`` count table; missing counts are 0 or stay NULL."""
    c = counts.select(key, F.col("n").alias(name))
    out = base.join(c, key, "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long")) if fill else out


def breakdown(fine: DataFrame, key: str, category: str, rename: dict[str, str],
              expected: list[str] | None = None, keep_empty: bool = False) -> DataFrame:
    """Long ``(key, category, n)`` counts -> one column per category.

    NULL categories are left out.  Known categories take the names in
    ``rename``; other values keep their own name and follow, most frequent
    first.  Each
    ``expected`` column exists even when its category never occurs.  Cells
    of zones present in ``fine`` are counts or 0; other zones are absent.
    """
    long = fine.filter(F.col(category).isNotNull())
    if not keep_empty:
        long = long.filter(F.col(category) != "")
    most = int(fine.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    totals = long.groupBy(category).agg(F.sum("n").alias("t")).limit(most + 1).collect()
    if len(totals) > most:
        raise ValueError(f"{category} has more than {most} values (spark.sql.pivotMaxValues), too many for columns")
    values = [r[0] for r in sorted(totals, key=lambda r: (-r["t"], r[0]))]
    wide = long.groupBy(key).pivot(category, values).agg(F.sum("n"))
    known = [v for v in rename if v in values]
    extra = [v for v in values if v not in rename]
    cols = [F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias(rename[v]) for v in known]
    cols += [F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias(v) for v in extra]
    out = wide.select(key, *cols)
    for name in expected or []:
        if name not in out.columns:
            out = out.withColumn(name, F.lit(0).cast("long"))
    order = [rename[v] for v in rename if rename[v] in out.columns]
    order += [n for n in (expected or []) if n not in order]
    order += [v for v in extra if v not in order]
    return out.select(key, *order)


def population(c: Column | None = None) -> Column:
    """Census population as a long, 0 when unmatched or missing."""
    return fill_and_cast(F.col("Poblacion_2024") if c is None else c)


def rate(n: str, pop: str = "Poblacion_2024", per: float = 10_000.0) -> Column:
    return rate_per(F.col(n), F.col(pop), per)

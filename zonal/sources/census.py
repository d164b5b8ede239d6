"""Census workbooks, delivered as one row per spreadsheet row.

The cell table has ``workbook, sheet, sheet_pos, row_num, c1..cN`` (text,
NULL when empty).  The population table lives on the sheet *named* "6";
its first three rows are titles, the fourth a header, then one row per
zone, a total row and footnotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.functions.text import apply_aliases, coerce_numeric, is_footnote, parse_percent, strip_ordinal

DEFAULT_WORKBOOK = "padro_districtes_2024.xlsx"
CENSUS_SHEET = "6"
SKIP_ROWS = 3   # title rows before the header
HEADER_ROWS = 1

# Typed census columns, in sheet order after the label column.
CENSUS_MEASURES = ["Superficie_ha", "Poblacion_2024", "Densidad_hab_km2", "Poblacion_2023"]


def sheet_rows(cells: DataFrame, sheet: str = CENSUS_SHEET, skip: int = SKIP_ROWS,
               header: int = HEADER_ROWS) -> DataFrame:
    """Data rows of the named sheet of every workbook (titles and header dropped)."""
    return cells.filter((F.col("sheet") == sheet) & (F.col("row_num") >= skip + header))


def workbook_scan(cells: DataFrame, width: int = 6, sheet: str = CENSUS_SHEET) -> DataFrame:
    """Text rows of sheet "6" of every workbook, first ``width`` columns.

    Entirely empty rows are dropped; totals and footnotes are kept.
    """
    cs = [f"c{i}" for i in range(1, width + 1)]
    empty = None
    for c in cs:
        t = F.col(c).isNull()
        empty = t if empty is None else (empty & t)
    return sheet_rows(cells, sheet).filter(~empty).select("workbook", "row_num", *cs)


def typed_census(rows: DataFrame) -> DataFrame:
    """Label plus typed measures; the change column is a percentage."""
    measures = [coerce_numeric(F.col(f"c{i + 2}")).alias(name)
                for i, name in enumerate(CENSUS_MEASURES)]
    return rows.select(
        *[c for c in ("workbook", "row_num") if c in rows.columns],
        F.col("c1").alias("Distrito"), *measures,
        parse_percent(F.col("c6")).alias("Variacion_interanual"))


def silver_census(cells: DataFrame, workbook: str | None = DEFAULT_WORKBOOK) -> DataFrame:
    """Typed census of one workbook (all when ``workbook`` is None).

    Rows without a label are dropped; totals and footnotes are kept for
    later cleaning.  Columns: (workbook, row_num,) Distrito, Superficie_ha,
    Poblacion_2024, Densidad_hab_km2, Poblacion_2023, Variacion_interanual.
    """
    rows = sheet_rows(cells)
    if workbook is not None:
        rows = rows.filter(F.col("workbook") == workbook)
    return typed_census(rows.filter(F.col("c1").isNotNull()))


def clean_census(census: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Census rows ready for matching: footnotes dropped, names cleaned.

    Adds ``nombre_norm`` (prefix removed, upper-cased, trimmed) and
    ``nombre_match`` (aliases applied).
    """
    kept = census.filter(~is_footnote(F.col("Distrito")))
    norm = strip_ordinal(F.col("Distrito"))
    return kept.withColumn("nombre_norm", norm).withColumn(
        "nombre_match", apply_aliases(F.col("nombre_norm"), aliases))

"""Cleaning zone names, census labels, categories and census numbers."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Census spellings of zone names and the zone layer's spelling of each.
ZONE_ALIASES = {
    "SAÏDELL": "SAIDELL",
    "SANT MARTÍ": "SANT MARTI",
    "VILARS MARÍTIMS": "VILARS MARITIMS",
    "ALGUERÓS": "ALGUEROS",
    "VILES DEL NORD": "VILARS DEL NORD",
    "VILES DE PONENT": "VILARS DE PONENT",
    "VILES DEL SUD": "VILARS DEL SUD",
}

# Labels of census rows that are footnotes rather than zones.
FOOTNOTE_MARKERS = ("Nota:", "Fuente:")

_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"
_ORDINAL = r"(?U)^[\s\p{Z}]*\d+\.[\s\p{Z}]*"
_NUMBER = r"(?U)^[\s\p{Z}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\p{Z}]*$"


def normalize_name(c: Column) -> Column:
    """Upper case, outer Unicode white space removed; accents and inner spaces kept."""
    return F.regexp_replace(F.upper(c), _EDGE_SPACE, "")


def strip_ordinal(c: Column) -> Column:
    """Drop one leading ``' 9. '``-style prefix, then normalise the name."""
    return normalize_name(F.regexp_replace(c, _ORDINAL, ""))


def apply_aliases(c: Column, aliases: dict[str, str] | None = None) -> Column:
    """Whole-value replacement; values not in the list are unchanged."""
    aliases = ZONE_ALIASES if aliases is None else aliases
    out = None
    for src, dst in aliases.items():
        out = (F.when(c == src, F.lit(dst)) if out is None
               else out.when(c == src, F.lit(dst)))
    return c if out is None else out.otherwise(c)


def is_footnote(c: Column, markers=FOOTNOTE_MARKERS) -> Column:
    """True when the label contains a footnote marker (case-sensitive); NULL is not."""
    test = None
    for m in markers:
        t = F.instr(c, m) > 0
        test = t if test is None else (test | t)
    return F.coalesce(test, F.lit(False))


def coerce_numeric(c: Column) -> Column:
    """Text -> double: optional sign, digits, fraction, exponent; else NULL.

    Unlike a plain cast, ``'nan'``, ``'inf'``, ``'1d'``, ``'1,5'`` and
    ``'n/d'`` are rejected.
    """
    core = F.regexp_extract(c, _NUMBER, 1)
    return F.when(core != "", core.try_cast("double"))


def parse_percent(c: Column) -> Column:
    """``'4.12%'`` -> 4.12: every ``%`` and ``nan`` deleted, then parsed."""
    return coerce_numeric(F.replace(F.replace(c, F.lit("%"), F.lit("")), F.lit("nan"), F.lit("")))


def _fold(value, keep_spaces: bool):
    if value is None:
        return None
    text = unicodedata.normalize("NFKD", value.upper())
    text = re.sub(r"[^A-Z ]" if keep_spaces else r"[^A-Z]", "", text)
    return text.strip(" ") if keep_spaces else text


@F.pandas_udf(T.StringType())
def fold_category(values: pd.Series) -> pd.Series:
    """Upper case, NFKD, keep only A-Z and spaces, trim spaces."""
    return values.map(lambda v: _fold(v, True), na_action="ignore")


@F.pandas_udf(T.StringType())
def fold_category_compact(values: pd.Series) -> pd.Series:
    """Upper case, NFKD, keep only A-Z (spaces removed too)."""
    return values.map(lambda v: _fold(v, False), na_action="ignore")

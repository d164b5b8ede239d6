"""Indicator arithmetic: rates, totals and integer population."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_per(n: Column, population: Column, per: float = 10_000.0) -> Column:
    """``n / (population / per)`` in doubles; 0 when it is undefined.

    A zero or missing population, or a missing count, gives 0 rather than
    infinity or NaN.  The division order is kept so values are identical to
    dividing by the scaled population.
    """
    scaled = population.cast("double") / F.lit(float(per))
    return F.coalesce(F.try_divide(n.cast("double"), scaled), F.lit(0.0))


def rate_per_1000(value: Column, population: Column) -> Column:
    """``value / population * 1000``; NULL (never infinite) when population is 0."""
    return F.try_divide(value.cast("double"), population.cast("double")) * F.lit(1000.0)


def fill_and_cast(c: Column) -> Column:
    """Missing -> 0, then truncation toward zero to a long."""
    return F.coalesce(c, F.lit(0)).cast("long")


def row_total(*cols: Column) -> Column:
    """Sum of the columns; NULL when any of them is NULL."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total

"""Joining rows to the version of something that was valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, at: str, versions: DataFrame, since: str, by: list[str] | None = None,
          period: str = "month") -> DataFrame:
    """``rows`` with ``version``, a struct of the latest row of ``versions`` that began by their time.

    A version begins at ``since``, included, and ends where the next one of the same
    ``by`` columns begins.  It is null for times before the first version and for null
    times.  Rows stay as often as they occur; of versions that begin together the greatest counts.

    Both sides are merged in order of time, so no row meets more than one version.  Each
    ``period`` is merged alone, opened by the version still valid from before, so
    rows that all have the same key still spread over many tasks.
    """
    by, key = by or [], [f"_{c}" for c in by or []]
    timed = rows.filter(F.col(at).isNotNull()).select(
        *(F.col(c).alias(k) for c, k in zip(by, key)), F.date_trunc(period, at).alias("_period"), F.col(at).alias("_at"),
        F.lit(2).alias("_turn"), F.struct(*rows.columns).alias("_row"))
    known = versions.filter(F.col(since).isNotNull()).select(
        *(F.col(c).alias(k) for c, k in zip(by, key)), F.date_trunc(period, since).alias("_period"), F.col(since).alias("_at"),
        F.lit(1).alias("_turn"), F.struct(*versions.columns).alias("version"))

    latest = F.last("version", ignorenulls=True)
    order = Window.orderBy("_at", "_turn", "version").rowsBetween(Window.unboundedPreceding, 0)
    periods = timed.select(*key, "_period", F.col("_period").alias("_at"), F.lit(0).alias("_turn")).distinct()
    opened = periods.unionByName(known, allowMissingColumns=True) \
        .withColumn("version", latest.over(order.partitionBy(*key))).filter("_turn = 0")
    merged = timed.unionByName(known, allowMissingColumns=True).unionByName(opened, allowMissingColumns=True) \
        .withColumn("version", latest.over(order.partitionBy(*key, "_period"))).filter("_turn = 2")
    never = rows.filter(F.col(at).isNull()).withColumn("version", F.lit(None).cast(known.schema["version"].dataType))
    return merged.select("_row.*", "version").unionByName(never)

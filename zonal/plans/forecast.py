"""Forecasts of what the zones will need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.plans.common import ZONE_KEY, city
from zonal.session import cut_lineage

MONTHS = 12
# A month counts half as much as one that is this many months later.
HALF_LIFE = 36.0
# Dwellings added to both sides of a season's ratio, so that few dwellings make no season.
SEASON_PRIOR = 100.0


def forecast(zones: DataFrame, counts: DataFrame, first_month: str) -> DataFrame:
    """``predicted`` dwellings for each of ``zones`` (coddistrit) and the 12 months from ``first_month`` on.

    ``counts`` has coddistrit, month (its first day) and n.  A zone is expected
    to keep its usual number a day, times the season: how the month's share of
    the whole city's dwellings compares with its length.  Only months before
    the first one are used; without any, the forecast is 0.
    """
    start = F.lit(first_month).cast("date")
    days = F.day(F.last_day("month"))
    weight = F.pow(F.lit(0.5), F.months_between(start, "month") / HALF_LIFE)
    past = counts.filter(F.col("month") < start)
    per_month = past.groupBy("month").agg(F.sum("n").alias("n"))
    calendar = past.agg(F.min("month").alias("m")) \
        .select(F.explode(F.expr("sequence(m, add_months(date'" + first_month + "', -1), interval 1 month)")).alias("month")) \
        .join(per_month, "month", "left") \
        .select("month", (weight * F.coalesce("n", F.lit(0))).alias("n"), (weight * days).alias("days"))
    seen = calendar.agg(F.sum("n").alias("n"), F.sum("days").alias("days")).first()  # two numbers
    n, length = seen.n or 0.0, seen.days or 1.0
    usual = past.groupBy(ZONE_KEY).agg((F.sum(weight * F.col("n")) / length).alias("per_day"))
    season = calendar.groupBy(F.month("month").alias("of_year")).agg(
        ((F.sum("n") + SEASON_PRIOR) / (F.sum("days") * n / length + SEASON_PRIOR)).alias("season"))
    ahead = F.transform(F.sequence(F.lit(0), F.lit(MONTHS - 1)), lambda k: F.add_months(start, k))
    return zones.select(ZONE_KEY, F.explode(ahead).alias("month")).withColumn("of_year", F.month("month")) \
        .join(usual, ZONE_KEY, "left").join(season, "of_year", "left") \
        .select(ZONE_KEY, "month", F.coalesce(F.col("per_day") * days * F.coalesce("season", F.lit(1.0)), F.lit(0.0)).alias("predicted"))


def housing_need_forecast(spark: SparkSession, folder: str, first_month: str = "2023-07-01") -> DataFrame:
    """Protected dwellings newly qualified per zone and month (UTC): the forecast beside the actual number."""
    c = city(spark, folder)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fecha_calif") / 86400).cast("int"))
    counts = cut_lineage(c.assigned("housing_units", ["fecha_calif"])
                         .filter(F.col(ZONE_KEY).isNotNull() & F.col("fecha_calif").isNotNull())
                         .groupBy(ZONE_KEY, F.trunc(day, "month").alias("month")).agg(F.count("*").alias("n")))
    return forecast(c.zones.table.select(ZONE_KEY), counts, first_month).join(counts, [ZONE_KEY, "month"], "left") \
        .select(ZONE_KEY, "month", "predicted", F.coalesce("n", F.lit(0)).alias("actual"))

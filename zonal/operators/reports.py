"""Rankings, colour classes, comparisons and previews over small result tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonal.session import cut_lineage


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in a total order, without a
    single-partition window.

    The rows are range-partitioned by the sort; each partition numbers its
    own rows and adds the number of rows of the partitions before it (one
    count per partition, collected to the driver).
    """
    sorted_df = cut_lineage(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    sizes = {r["_pid"]: r["n"] for r in
             sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, run = {}, 0
    for pid in sorted(sizes):
        offsets[pid] = run
        run += sizes[pid]
    offset = F.lit(0)
    for pid, off in offsets.items():
        offset = F.when(F.col("_pid") == pid, F.lit(off)).otherwise(offset)
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    return (sorted_df.withColumn(name, (offset + local).cast("int")).drop("_pid")
            .orderBy(name))


def mean_by_name(df: DataFrame, value: str, name: str = "nombre", alias: str = "value") -> DataFrame:
    """Mean of a measure per name as stored; NULL names dropped, NULL values skipped."""
    return (df.filter(F.col(name).isNotNull()).groupBy(name)
            .agg(F.avg(F.col(value).cast("double")).alias(alias)))


def rank_by(df: DataFrame, value: str = "value", name: str = "nombre") -> DataFrame:
    """Descending by value (NULL last), ties by name, with positions."""
    return with_position(df, F.desc_nulls_last(value), F.asc_nulls_last(name))


def color_classes(df: DataFrame, value: Column, classes: int = 6,
                  by: str | None = None) -> DataFrame:
    """Equal-width classes 1..n of ``value`` between its least and greatest
    non-NULL values (per ``by`` group when given).

    A value on a break takes the upper class, the maximum is in class n, a
    constant column is all class 1 and NULL stays NULL.
    """
    v = df.withColumn("_v", value.cast("double"))
    stats_cols = [F.min("_v").alias("_lo"), F.max("_v").alias("_hi")]
    if by:
        stats = v.groupBy(by).agg(*stats_cols)
        v = v.join(stats, by, "left")
    else:
        row = v.agg(*stats_cols).first()
        v = v.withColumns({"_lo": F.lit(row["_lo"]).cast("double"),
                           "_hi": F.lit(row["_hi"]).cast("double")})
    n = F.lit(classes)
    raw = F.lit(1) + F.floor(n * (F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    cls = (F.when(F.col("_v").isNull(), F.lit(None))
           .when(F.col("_hi") == F.col("_lo"), F.lit(1))
           .otherwise(F.least(raw, n)))
    return v.withColumn("color_class", cls.cast("int")).drop("_v", "_lo", "_hi")


def compare(tables: list[DataFrame], on: str = "nombre") -> DataFrame:
    """Chain of full outer joins on a name; gaps stay NULL."""
    return reduce(lambda a, b: a.join(b, on, "full"), tables)


def preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest key (a distributed top-n)."""
    return df.orderBy(F.asc_nulls_last(key)).limit(n)


def inequality(counts: DataFrame, key: str) -> DataFrame:
    """How unevenly each layer's ``n`` facilities are spread over the ``p`` inhabitants of zones.

    ``counts`` has ``layer``, the zone ``key``, ``n`` and ``p``, one row per
    layer and zone.  Zones without inhabitants don't take part.  ``gini`` is the
    mean difference between all pairs of inhabitants, found from running totals
    over the zones in order of n / p; it is NULL for a layer without facilities.
    The least and best served zones have their rate per 10,000; of equals the
    smallest key counts.
    """
    whole = "decimal(19,0)"  # products of two totals stay exact
    served = F.col("n") / F.col("p")
    before = Window.partitionBy("layer").orderBy("served", key).rowsBetween(Window.unboundedPreceding, -1)
    zones = counts.filter("p > 0").withColumn("served", served) \
        .withColumns({v: F.col(v).cast(whole) for v in ("n", "p")}) \
        .withColumns({f"{v}_before": F.coalesce(F.sum(v).over(before).cast(whole), F.lit(0).cast(whole))
                      for v in ("n", "p")})
    gap = F.col("n") * F.col("p_before") - F.col("p") * F.col("n_before")
    per_10k = F.col("n").cast("double") / (F.col("p").cast("double") / 10_000)

    def first_by(order: Column) -> Column:
        return F.min(F.struct(order.alias("order"), F.col(key).alias("zone"), per_10k.alias("rate")))

    found = zones.groupBy("layer").agg(
        F.count("*").alias("n_zones"), F.sum(gap).cast("double").alias("gaps"),
        F.sum("n").cast("double").alias("all_n"), F.sum("p").cast("double").alias("all_p"),
        first_by(F.col("served")).alias("lowest"), first_by(-F.col("served")).alias("highest"))
    return found.select(
        "layer", "n_zones", F.try_divide("gaps", F.col("all_n") * F.col("all_p")).alias("gini"),
        F.col("lowest.zone").alias("lowest_zone"), F.col("lowest.rate").alias("lowest_por_10k"),
        F.col("highest.zone").alias("highest_zone"), F.col("highest.rate").alias("highest_por_10k"))

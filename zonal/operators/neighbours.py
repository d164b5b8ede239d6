"""Which zones lie side by side, and what zones have in common with their neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.session import cut_lineage

DEALS = 100_000  # random deals per value: shares are off by at most 0.5 % in all but rare cases
DEALT_AT_ONCE = 1 << 21


def sharing_a_line(edges: DataFrame, key: str, cell: float, tolerance: float) -> DataFrame:
    """Pairs (``key``, ``neighbour``), in both directions, whose outlines run along each other.

    ``edges`` has (key, x1, y1, x2, y2).  Outlines that only touch or cross at a point
    don't count.  Their vertices may differ: two edges share a line where one lies within
    ``tolerance`` of the other for a longer stretch.  Edges meet in square cells.
    """
    def cells(low: str, high: str):
        return F.explode(F.sequence(F.floor((F.least(low, high) - tolerance) / cell), F.floor((F.greatest(low, high) + tolerance) / cell)))

    placed = edges.withColumn("row", cells("y1", "y2")).withColumn("col", cells("x1", "x2"))
    other = placed.toDF(*(c if c in ("row", "col") else f"o{c}" for c in placed.columns))
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    length = F.sqrt(dx * dx + dy * dy)

    def seen(x: str, y: str):
        """Place along the edge's line and distance from it."""
        px, py = F.col(x) - F.col("x1"), F.col(y) - F.col("y1")
        return (px * dx + py * dy) / length, (px * dy - py * dx) / length

    (t1, d1), (t2, d2) = seen("ox1", "oy1"), seen("ox2", "oy2")
    start, end = F.greatest(F.least(t1, t2), F.lit(0.0)), F.least(F.greatest(t1, t2), length)

    def distance(t):
        return F.abs(d1 + F.try_divide((t - t1) * (d2 - d1), t2 - t1))  # null for an edge at right angles

    beside = (end - start > 2 * tolerance) & (distance(start) <= tolerance) & (distance(end) <= tolerance)
    return placed.join(other, ["row", "col"]).filter((F.col(key) != F.col(f"o{key}")) & beside) \
        .select(key, F.col(f"o{key}").alias("neighbour")).distinct()


def _share_of_lower_means(mean: float, others: np.ndarray, n: int, seed: int) -> float:
    """Share of random choices of ``n`` of the other values whose mean is no greater."""
    random, lower, left = np.random.default_rng(seed), 0, DEALS
    while left:
        rows = min(left, max(1, DEALT_AT_ONCE // len(others)))
        dealt = others[np.argpartition(random.random((rows, len(others))), n - 1, axis=1)[:, :n]]
        lower += int((dealt.mean(axis=1) <= mean + 1e-9 * abs(mean)).sum())
        left -= rows
    return lower / DEALS


def against_neighbours(values: DataFrame, pairs: DataFrame, group: str, key: str) -> DataFrame:
    """Each value beside the mean of its neighbours', and how likely chance makes that as low.

    ``values`` has group, key and value, ``pairs`` key and neighbour.  Adds
    ``n_neighbours`` (those with a value in the group), ``neighbour_mean`` and ``p_value``:
    the share of deals of all other values of the group to the other keys
    in which the neighbours' mean is no greater.  The last two are null without neighbours.
    Deals are drawn at random, alike in every run.
    """
    near = pairs.join(values.select(group, F.col(key).alias("neighbour"), F.col("value").alias("near")), "neighbour") \
        .groupBy(group, key).agg(F.count("*").cast("int").alias("n_neighbours"), F.avg("near").alias("neighbour_mean"))
    every = values.groupBy(group).agg(F.sort_array(F.collect_list("value")).alias("all"))
    full = values.join(near, [group, key], "left").fillna(0, ["n_neighbours"]).join(every, group)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares = []
            for g, k, value, n, mean, everyone in zip(*(batch[c] for c in (group, key, "value", "n_neighbours", "neighbour_mean", "all"))):
                others = np.delete(everyone, np.searchsorted(everyone, value))
                shares.append(_share_of_lower_means(mean, others, n, crc32(f"{g} {k}".encode())) if n else None)
            yield batch.drop(columns="all").assign(p_value=pd.Series(shares, dtype=float, index=batch.index))

    schema = full.drop("all").withColumn("p_value", F.lit(None).cast("double")).schema
    spread = full.repartition(4 * values.sparkSession.sparkContext.defaultParallelism, group, key)
    return spread.mapInPandas(deal, schema)


def linked_groups(members: DataFrame, pairs: DataFrame, group: str, key: str) -> DataFrame:
    """``members`` (group, key) with ``cluster``, the smallest key they reach through neighbours who are members."""
    links = cut_lineage(pairs.join(members, key).join(members.withColumnRenamed(key, "neighbour"), [group, "neighbour"]).select(group, key, "neighbour"))
    found, before = members.withColumn("cluster", F.col(key)), None
    while True:
        reached = links.join(found.select(group, F.col(key).alias("neighbour"), F.col("cluster").alias("theirs")), [group, "neighbour"]) \
            .groupBy(group, key).agg(F.min("theirs").alias("theirs"))
        found = cut_lineage(found.join(reached, [group, key], "left").select(group, key, F.least("cluster", "theirs").alias("cluster")))
        after = found.agg(F.sum(F.xxhash64(group, key, "cluster").cast("decimal(38,0)"))).first()[0]
        if after == before:
            return found
        before = after

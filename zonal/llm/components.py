"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.session import cut_lineage


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """Replace links (a > b) by links to the smallest neighbour, in both directions.

    First every node's larger neighbours are linked to the smallest node it
    knows, then every node and its smaller neighbours are.  Only minima are
    gathered per node, so a node with very many links is no burden.
    """
    both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("e")).select("e.*")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    return larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                            F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                                          .alias("e")).select("e.*").filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component.

    ``edges`` has two columns of one orderable type; nulls and loops are ignored.
    Roots themselves, and nodes without links, aren't listed.  Each round is
    written to the shared folder; the number of rounds grows with the logarithm
    of the longest path.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = cut_lineage(edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    mark = F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")
    before = links.agg(*mark).first()
    while before.n:
        links = cut_lineage(_linked_to_smallest(links))
        after = links.agg(*mark).first()
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))

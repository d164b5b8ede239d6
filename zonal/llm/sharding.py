"""Place documents on shards by weighted draws down a tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.session import cut_lineage

# Shards are numbered in parts of this many, so that no task has to hold a whole one.
PARTS = 4096
Shard = tuple[str, str, int, float]  # region, rack, number, weight


def shard_tree(shards: Iterable[Shard]) -> Column:
    """The tree as a constant: each node has a path, the weight of what it holds, and its children."""
    regions: dict[str, dict[str, list]] = {}
    for region, rack, number, weight in shards:
        if weight > 0:
            regions.setdefault(region, {}).setdefault(rack, []).append((number, float(weight)))

    def node(path: str, weight: float, **rest: Column) -> Column:
        return F.struct(F.lit(path).alias("path"), F.lit(weight).alias("weight"), *(c.alias(k) for k, c in rest.items()))

    return F.array(*(node(region, sum(w for rack in racks.values() for _, w in rack), racks=F.array(*(
        node(f"{region}/{rack}", sum(w for _, w in leaves), shards=F.array(*(
            node(f"{region}/{rack}/{number}", w, number=F.lit(number)) for number, w in leaves)))
        for rack, leaves in racks.items()))) for region, racks in regions.items()))


def draw(key: Column, nodes: Column) -> Column:
    """The node that wins the key; its chance is its share of the weights.

    Every node draws from the key and its own path alone, so a changed weight
    moves keys only between that node and its siblings.
    """
    def ticket(node: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, node["path"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.ln(even) / node["weight"]).alias("at"), node.alias("node"))

    return F.array_min(F.transform(nodes, ticket))["node"]


def shard_of(key: Column, shards: Iterable[Shard]) -> Column:
    """Number of the shard that holds ``key``.  Null keys share one shard."""
    return draw(key, draw(key, draw(key, shard_tree(shards))["racks"])["shards"])["number"]


def numbered(placed: DataFrame) -> DataFrame:
    """Add ``slot``: places 0, 1, ... within each ``shard``, by parts of a shard and doc_id.

    Parts are counted first, so each is numbered from its own offset.
    """
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(PARTS)))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    offsets = counts.select("shard", "part", before.alias("before"))  # PARTS rows per shard at most
    return placed.withColumn("place", place).join(offsets, ["shard", "part"]) \
        .withColumn("slot", F.col("before") + F.col("place")).drop("part", "place", "before")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document among eight, and among nine after adding a region with one more.

    The ninth shard takes documents only into itself, because no weight inside
    the older regions changes.
    """
    eight = [(f"region{n // 4}", f"rack{n // 2 % 2}", n, 1.0) for n in range(8)]
    nine = [*eight, ("region2", "rack0", 8, 1.0)]
    text = F.coalesce("text", F.lit("")).cast("binary")
    placed = cut_lineage(spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), eight).alias("shard"),
        shard_of(F.col("doc_id"), nine).alias("grown_shard")))
    return numbered(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

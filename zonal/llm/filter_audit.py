"""How document filters overlap, whatever the order in which they are applied.

Five filters fail a document: (A) few words, (B) repetitive words, (C) many capitals,
(D) symbols of markup or code, (E) a text that a document with a smaller id has too.
Four of them look at one text alone.  For the fifth, a counting Bloom filter over
all texts clears those that certainly occur once; only the others are shuffled and
compared in full.  Every document then is a mask of the filters that it fails, and
all figures for all 120 orders are sums over the counts of the 32 masks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.session import cut_lineage

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
SYMBOLS = b"#$%&*|"
NO_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes inside a character of UTF-8
# Counters per document, and how many there are at most: the tasks get a bit for each, 64 MB.
# Beyond 30 million documents more unique texts are compared in vain; results stay the same.
COUNTERS_PER_TEXT, MOST_COUNTERS = 16, 1 << 29


def failed_alone(text: bytes) -> int:
    """Mask of the filters A to D that a text fails."""
    words = text.split()
    capitals = len(text.translate(None, NO_CAPITALS))
    return ((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1
            | (100 * capitals > 10 * len(text.translate(None, CONTINUATION))) << 2
            | any(s in text for s in SYMBOLS) << 3)


def with_masks(texts: DataFrame) -> DataFrame:
    """Replace ``text`` (binary, the last column) by ``mask``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = pa.array(map(failed_alone, batch.column("text").to_pylist()), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], masks], names=[*batch.schema.names[:-1], "mask"])

    kept = texts.drop("text")
    return texts.mapInArrow(run, kept.withColumn("mask", F.lit(0)).schema)


def counters_seen_twice(hashes: DataFrame, counters: int) -> bytes:
    """A bit for each counter of the Bloom filter that two rows or more reach.

    ``hash`` gives each row two counters.  Tasks add up their own rows before the
    counts are merged, so a text that fills a third of the table is no burden.
    """
    place = F.explode(F.array(*(c.bitwiseAND(F.lit(counters - 1)) + 1 for c in (F.col("hash"), F.shiftright("hash", 32)))))
    often = hashes.select(place.alias("place")).groupBy("place").count().filter("count > 1")
    parts = often.groupBy(F.bitmap_bucket_number("place").alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toArrow()
    bits = np.zeros(max(counters, 1 << 15) >> 3, np.uint8)
    for part, found in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        bits[(part - 1) << 12:part << 12] = np.frombuffer(found, np.uint8)
    return bits.tobytes()


def possibly_repeated(rows: DataFrame, seen_twice, counters: int) -> DataFrame:
    """Rows both of whose counters were reached twice; others occur once for certain.

    ``seen_twice`` is the broadcast result of :func:`counters_seen_twice`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(seen_twice.value, np.uint8)
        for batch in batches:
            found = np.ones(batch.num_rows, bool)
            for shift in (0, 32):
                place = batch.column("hash").to_numpy() >> shift & counters - 1
                found &= (bits[place >> 3] >> (place & 7) & 1).astype(bool)
            yield batch.filter(pa.array(found))

    return rows.mapInArrow(run, rows.schema)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``n`` documents for each ``part`` (lang), ``mask`` of failed filters, ``good`` and ``toxic``.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic; other
    columns are ignored.  A null text is empty and a null lang the part "".  Rows with equal ids and texts don't
    make each other repeated, nor do rows without an id.  Of several labels of a
    document the highest values count.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                        F.xxhash64(text).alias("hash"), text.alias("text"))
    masks = cut_lineage(with_masks(texts))
    counters = min(1 << max(15, (COUNTERS_PER_TEXT * masks.count() - 1).bit_length()), MOST_COUNTERS)
    seen_twice = spark.sparkContext.broadcast(counters_seen_twice(masks, counters))

    named = texts.filter("doc_id is not null").select("doc_id", "hash", "text")
    first = possibly_repeated(named, seen_twice, counters).groupBy("hash", "text").agg(F.min("doc_id").alias("doc_id"))
    masks = masks.join(labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")), "doc_id", "left") \
        .fillna(False, ["good", "toxic"])
    masks = cut_lineage(masks)
    repeated = possibly_repeated(masks.filter("doc_id is not null"), seen_twice, counters) \
        .join(first.select("hash", "doc_id"), ["hash", "doc_id"], "left_anti")
    # Repeated documents were counted without that failure: move them to the mask that has it.
    key = ["part", "mask", "good", "toxic"]
    moved = repeated.groupBy(*key).agg(F.count("*").alias("n")) \
        .select("part", F.explode(F.array(F.struct("mask", (-F.col("n")).alias("n")),
                                          F.struct((F.col("mask") + REPEATED).alias("mask"), "n"))).alias("m"), "good", "toxic") \
        .select("part", "m.mask", "good", "toxic", "m.n")
    return masks.groupBy(*key).agg(F.count("*").alias("n")).unionByName(moved).groupBy(*key).agg(F.sum("n").alias("n"))


def order_effects(counts: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, per part; see :func:`audited_filters`."""
    steps = [(letters, k + 1, FILTERS.index(letters[k]), sum(1 << FILTERS.index(c) for c in letters[:k]))
             for letters in map("".join, permutations(FILTERS)) for k in range(len(FILTERS))]
    every = F.from_json(F.lit(str([{"filter_order": o, "step": s, "filter": 1 << f, "before": b} for o, s, f, b in steps])
                              .replace("'", '"')), "array<struct<filter_order string, step int, filter int, before int>>")
    rows = counts.withColumn("s", F.explode(every)).select("*", "s.*")
    fails = F.col("mask").bitwiseAND(F.col("filter")) > 0
    earlier = F.col("mask").bitwiseAND(F.col("before")) > 0

    def documents(which) -> F.Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    removed = fails & ~earlier
    # Of all orders, a filter comes first among the k that a document fails in one of k.
    orders = F.lit(len(steps) // len(FILTERS)) / F.bit_count("mask")
    return rows.groupBy("part", "filter_order", "step").agg(
        documents(~fails & ~earlier).alias("kept"), documents(removed).alias("removed"),
        documents(fails & earlier).alias("redundant"), documents(F.col("mask") == F.col("filter")).alias("unique_fails"),
        documents(removed & F.col("good")).alias("good_lost"), documents(removed & F.col("toxic")).alias("toxic_lost"),
        F.sum(F.when(fails, (F.col("n") * orders).cast("long")).otherwise(0)).alias("shapley"))


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each language and order of the five filters: what every step keeps and removes.

    ``redundant`` documents were removed earlier, ``unique_fails`` fail no other
    filter, ``shapley`` is what the filter removes summed over all orders.
    """
    tables = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return order_effects(failure_counts(*tables))

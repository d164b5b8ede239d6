"""Near-duplicate documents by the bit distance of their SimHash fingerprints."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.components import components
from zonal.session import cut_lineage


def fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """64 bits, each set if it is set in over half of the shingles' XXH64 hashes.

    A-Z are lower-cased; white space is ASCII.  No words give 0; fewer words
    than a shingle has form one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(min(words_per_shingle, len(words))))))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    often = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(often, bitorder="little").view("<u8")[0])


def text_key() -> Column:
    """Tells rows of one doc_id, or rows without one, apart by their texts."""
    return F.xxhash64(F.col("doc_id").isNull(), "text")


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id``, ``text_key`` and ``fingerprint`` (its 64 bits as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, words_per_shingle) for t in batch.column(2).to_pylist()], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "text_key": batch.column(1),
                                   "fingerprint": pa.array(found.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), text_key(), F.col("text").cast("binary")) \
        .mapInArrow(run, "doc_id long, text_key long, fingerprint long")


BITS = 64
# Above this many fingerprints in one bucket, links are found through shared
# midpoints (about 2,000 rows per fingerprint) instead of comparing all pairs.
LARGEST_BUCKET = 4096
# A probe is shuffled, a candidate only compared: their rough costs.
PROBE_COST, CANDIDATE_COST = 10.0, 1.0


def bit_moments(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, how many have both set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy().view("<u8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(values)
        i, j = np.triu_indices(BITS)
        yield pa.record_batch({"i": pa.array([-1, *i]), "j": pa.array([-1, *j]),
                               "n": pa.array([n, *both[i, j].astype(int)], pa.int64())})

    rows = prints.select("fingerprint").mapInArrow(run, "i long, j long, n long") \
        .groupBy("i", "j").agg(F.sum("n").alias("n")).collect()  # 2,081 rows
    total, both = 0, np.zeros((BITS, BITS))
    for r in rows:
        if r.i < 0:
            total = r.n
        else:
            both[r.i, r.j] = both[r.j, r.i] = r.n
    return total, both


def correlated_groups(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bits into groups of even size, each around strongly correlated bits."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.outer(p * (1 - p), p * (1 - p)))
    tie = np.abs(np.divide(both / max(n, 1) - np.outer(p, p), spread, out=np.zeros_like(spread), where=spread > 0))
    np.fill_diagonal(tie, 0)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        order = sorted(free)
        group = [max(order, key=lambda b: tie[b, order].max())]
        while len(group) < size:
            rest = sorted(free - set(group))
            group.append(max(rest, key=lambda b: tie[b, group].sum()))
        groups.append(sorted(group))
        free -= set(group)
    return groups


def _cost(n: int, differ: np.ndarray, most: int) -> list[float]:
    """Estimated cost of probing one group of bits at thresholds -1 (not at all) to ``most``."""
    chance = np.zeros(most + 1)  # that two fingerprints differ in exactly k of the bits
    chance[0] = 1
    for d in differ:
        chance[1:] = chance[1:] * (1 - d) + chance[:-1] * d
        chance[0] *= 1 - d
    return [0.0] + [PROBE_COST * n * sum(math.comb(len(differ), k) for k in range(t + 1))
                    + CANDIDATE_COST * n * n / 2 * chance[:t + 1].sum() for t in range(most + 1)]


def allocate(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, the cheapest that miss no pair.

    If two fingerprints differ in at most ``distance`` bits and the thresholds of
    m groups sum to ``distance - m + 1``, some group differs by no more than its
    own threshold.  For each m, dynamic programming shares out the sum.
    """
    p = np.diag(both) / max(n, 1)
    differ = 2 * p * (1 - p)
    best, chosen = math.inf, []
    for parts in range(1, distance + 2):
        groups = correlated_groups(n, both, parts)
        table = {0: (0.0, ())}  # by the sum of (threshold + 1): cost, thresholds
        for group in groups:
            cost, step = _cost(n, differ[group], distance), {}
            for used, (so_far, thresholds) in table.items():
                for t in range(-1, distance - used + 1):
                    new = (so_far + cost[t + 1], (*thresholds, t))
                    step[used + t + 1] = min(step.get(used + t + 1, (math.inf,)), new)
            table = step
        cost, thresholds = table[distance + 1]
        if cost < best:
            best, chosen = cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]
    return chosen


def _signed(bits: Iterable[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _flips(bits: Iterable[int], most: int) -> list[int]:
    return [_signed(c) for k in range(most + 1) for c in combinations(bits, k)]


def _constants(values: list[int]) -> Column:
    """A constant array, parsed once; a literal for each value takes far longer to plan."""
    return F.from_json(F.lit(str(values)), "array<bigint>")


def linked_fingerprints(prints: DataFrame, distance: int, largest_bucket: int = LARGEST_BUCKET) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints at most ``distance`` bits apart.

    Each fingerprint is indexed by the bits of every group and probes the keys
    within the group's threshold; pairs that meet are verified.  Fingerprints
    around a crowded bucket list all values within half the distance instead: two
    of them share such a midpoint just if they are close enough, and are linked
    to the smallest one that has it.  ``distance`` must be even.
    """
    if distance % 2:
        raise ValueError("the bit distance must be even")
    groups = allocate(*bit_moments(prints), distance)
    keys = [F.col("fingerprint").bitwiseAND(F.lit(_signed(bits))) for bits, _ in groups]

    def at(key: Column, part: int) -> Column:
        return F.struct(F.lit(part).alias("part"), key.alias("key"))

    index = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*map(at, keys, range(len(keys))))).alias("k"))

    def around_key(part: int) -> Column:
        return F.transform(_constants(_flips(*groups[part])), lambda f: at(keys[part].bitwiseXOR(f), part))

    probes = prints.select(F.col("fingerprint").alias("a"),
                           F.explode(F.concat(*map(around_key, range(len(groups))))).alias("k"))
    index, probes = (x.select(x.columns[0], "k.part", "k.key") for x in (index, probes))
    crowded = cut_lineage(index.groupBy("part", "key").count().filter(F.col("count") > largest_bucket).drop("count"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    if crowded.isEmpty():
        return probes.join(index, ["part", "key"]).filter((F.col("a") < F.col("b")) & close).select("a", "b")
    pairs = probes.join(index.join(crowded, ["part", "key"], "left_anti"), ["part", "key"]) \
        .filter((F.col("a") < F.col("b")) & close).select("a", "b")
    around = probes.join(crowded, ["part", "key"], "left_semi").select("a").distinct()
    half = _constants(_flips(range(BITS), distance // 2))
    listed = around.select("a", F.explode(F.transform(half, lambda f: F.col("a").bitwiseXOR(f))).alias("middle"))
    least = listed.groupBy("middle").agg(F.min("a").alias("b"))
    return pairs.union(listed.join(least, "middle").filter("a <> b").select("a", "b").distinct())


def near_duplicates(docs: DataFrame, words_per_shingle: int, distance: int,
                    largest_bucket: int = LARGEST_BUCKET) -> DataFrame:
    """``doc_id``, ``text_key``, ``fingerprint`` (signed long), ``component_id`` and ``first`` of every row.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest doc_id that links reach.  It is null
    only where no row of the component has an id.  ``first`` marks the row with
    that id; of different texts that share it, one; and all repetitions of that row.
    """
    prints = cut_lineage(fingerprints(docs, words_per_shingle))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min(row).alias("least")))
    found = components(linked_fingerprints(distinct, distance, largest_bucket))
    rooted = cut_lineage(distinct.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least").alias("least"))
    return prints.join(rooted.drop("least").join(least, "root").select("fingerprint", "least"), "fingerprint") \
        .select("doc_id", "text_key", "fingerprint", F.col("least.doc_id").alias("component_id"),
                row.eqNullSafe(F.col("least")).alias("first"))


def without_near_duplicates(docs: DataFrame, words_per_shingle: int, distance: int) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Different texts that share a doc_id, or have none, are documents of their own.
    Of rows with the same id and text one stays, whatever their other columns hold.
    """
    def keys(text: Column) -> dict[str, Column]:
        return {"simhash__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), "simhash__text": text}

    found = near_duplicates(docs.select("doc_id", "text"), words_per_shingle, distance)
    copies = found.filter(~F.col("first")).withColumns(keys(F.col("text_key"))).select("simhash__id", "simhash__text").distinct()
    return docs.withColumns(keys(text_key())).join(copies, ["simhash__id", "simhash__text"], "left_anti") \
        .dropDuplicates(["simhash__id", "simhash__text"]).drop("simhash__id", "simhash__text")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: 4-word shingles, up to 4 bits."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs, words_per_shingle=4, distance=4) \
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

"""Documents that share most of their word shingles, joined through parity sketches.

A sketch turns a bit over for each shingle, so two sketches differ in at most as many
places as their sets do.  Sets of similar size use sketches of the same width, cut into
more blocks than sets that are similar enough can differ in: some blocks then
are equal, and only documents with equal blocks meet.  A block is shipped as the XOR of
its shingles' hashes.  Texts that may be similar are compared in full at the end.

Blocks that very many documents share (in crowds of near copies, or a common passage)
don't list pairs.  A document whose other blocks suffice to find all partners ignores
them; the rest are gathered into crowds, where a comparison joins whole groups and what
is joined already isn't compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.components import components
from zonal.session import cut_lineage

WORDS_PER_SHINGLE = 5
PERCENT = 80  # of the union that two sets must share
# Largest set of each size band.  A partner of a set has at most a quarter more shingles, so it
# is in the same band or the next; the two differ by at most a quarter of the smaller one.
BANDS = [4]
while BANDS[-1] < 1 << 40:
    BANDS.append(max(BANDS[-1] + 1, BANDS[-1] * 5 // 4))
BANDS_ARRAY = np.array(BANDS)
CROWD = 24                   # documents with one equal block, beyond which they don't list pairs
BUCKET_BYTES = 8 << 20       # text whose blocks are sorted together: about 1 million
WAITING_BLOCKS = 4_000_000   # blocks that a task gathers before it passes them on
COMPARED_SHINGLES = 1 << 20  # in the texts that are compared at once
REMEMBERED_WORDS = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """XXH64 of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxh64_intdigest(word)
        return found


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * MIX
    return (x ^ x >> np.uint64(29)) * MIX


def shingle_set(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a shorter text is one shingle, one without words none."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(WORDS_PER_SHINGLE, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        rolled = rolled * MIX + each[k:len(words) - width + k + 1]
    return np.unique(_mixed(rolled))


def digest(shingles: np.ndarray) -> int:
    """62 bits that stand for a set."""
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(shingles.tobytes()) >> 2


def block_keys(shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """Hashes of the sketch's blocks that aren't empty, for pairs whose smaller set is in ``band``.

    The number says how many of them any partner shares at least.  Where that would be
    none, further sketches follow until it is one or more; partners do the same.
    """
    most = BANDS[band] // 4
    blocks = np.uint64(most + most // 4 + 2)
    out = []
    while True:
        block = (shingles >> np.uint64(32)) * blocks >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        tag = (np.uint64(len(out) << 50 | band << 40) + block[first]) * MIX
        out.append(_mixed(np.bitwise_xor.reduceat(shingles, first) ^ tag))
        shared = len(first) - min(len(shingles) // 4, most)
        if shared > 0:
            return np.concatenate(out), shared if len(out) == 1 else 1
        shingles = np.sort(_mixed(shingles))


def profiles(docs: DataFrame, buckets: int) -> DataFrame:
    """One row per document, and rows with the blocks of many documents for each bucket.

    Documents: doc_id, text_hash, n_shingles, node (the digest of the set), and how many
    blocks a partner shares at least if this is the smaller set or in the band above.
    """
    names = ["doc_id", "text_hash", "n_shingles", "node", "as_smaller", "as_larger", "bucket", "keys", "nodes"]
    kinds = [pa.int64()] * 4 + [pa.int32()] * 3 + [pa.binary()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen, keys, nodes, waiting = WordHashes(), set(), [], [], 0

        def passed_on() -> pa.RecordBatch:
            key = np.concatenate(keys)
            node = np.repeat(np.array([x for x, _ in nodes], np.uint64), [n for _, n in nodes])
            bucket = (key >> np.uint64(33)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            key, node, bucket = (key[order] & np.uint64(0xFFFFFFFF)).astype("<u4"), node[order], bucket[order]
            first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])).tolist()
            parts = [(int(bucket[a]), key[a:b].tobytes(), node[a:b].tobytes()) for a, b in zip(first, [*first[1:], len(key)])]
            keys.clear(), nodes.clear(), seen.clear()
            columns = [[None] * len(parts)] * 6 + [list(c) for c in zip(*parts)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

        for batch in batches:
            rows = []
            for doc, text_hash, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                shingles = shingle_set(text.as_py(), hashes)
                n, node, shared = len(shingles), None, [0, 0]
                if n:
                    node = digest(shingles)
                    band = int(np.searchsorted(BANDS_ARRAY, n))
                    for larger in (0, 1):
                        if n >= 4 and band >= larger:
                            found, shared[larger] = block_keys(shingles, band - larger)
                            if node not in seen:
                                keys.append(found)
                                nodes.append((node << 1 | larger, len(found)))
                                waiting += len(found)
                    seen.add(node)
                rows.append((doc, text_hash, n, node, *shared, None, None, None))
                if waiting > WAITING_BLOCKS:
                    yield passed_on()
                    waiting = 0
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows
                                             else [pa.array([], t) for t in kinds], names=names)
        if keys:
            yield passed_on()

    return docs.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, node long, as_smaller int, as_larger int, "
                                "bucket int, keys binary, nodes binary")


def meetings(blocks: DataFrame) -> DataFrame:
    """What equal blocks say, for each bucket.

    Rows with ``b``: the smaller set ``a`` and ``b`` share ``n`` blocks.  Rows with
    ``crowded``: ``a`` (twice its digest, plus one in its role as the larger set) has
    that block in common with more than CROWD others.
    """
    def run(table: pa.Table) -> pa.Table:
        key = np.frombuffer(b"".join(table["keys"].to_pylist()), "<u4")
        node = np.frombuffer(b"".join(table["nodes"].to_pylist()), "<u8").astype(np.int64)
        order = np.lexsort([node, key])
        key, node = key[order], node[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])])
        key, node = key[new], node[new]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(first, len(key)))
        pairs = [np.zeros((0, 2), np.int64)]
        for n in range(2, CROWD + 1):
            group = node[first[size == n][:, None] + np.arange(n)]
            i, j = np.triu_indices(n, 1)
            a, b = group[:, i].ravel(), group[:, j].ravel()
            a, b = np.where(a & 1, b, a), np.where(a & 1, a, b)  # the smaller set first, if one is known to be
            pairs.append(np.stack([a, b], 1)[a & 1 == 0] >> 1)
        pair = np.concatenate(pairs)
        pair = pair[np.lexsort([pair[:, 1], pair[:, 0]])]
        at = np.flatnonzero(np.concatenate([np.ones(min(len(pair), 1), bool), (pair[1:] != pair[:-1]).any(axis=1)]))
        many = np.repeat(size > CROWD, size)
        block = table["bucket"][0].as_py() << 32 | key[many].astype(np.int64)
        pad = [None] * len(block)
        return pa.table({"a": pa.array(np.concatenate([pair[at, 0], node[many]])),
                         "b": pa.array([*pair[at, 1].tolist(), *pad], pa.int64()),
                         "n": pa.array([*np.diff(np.append(at, len(pair))).tolist(), *pad], pa.int64()),
                         "crowded": pa.array([*[None] * len(at), *block.tolist()], pa.int64())})

    return blocks.groupBy("bucket").applyInArrow(run, "a long, b long, n long, crowded long")


def candidates(found: DataFrame) -> DataFrame:
    """Links (a, b) that connect every document with its partners; see :func:`profiles` for ``found``.

    Members of a crowd are linked to the blocks that they share instead of each other.
    """
    met = cut_lineage(meetings(found.filter("bucket is not null").select("bucket", "keys", "nodes")))
    sets = found.filter("node is not null").groupBy("node").agg(F.first("as_smaller").alias("as_smaller"), F.first("as_larger").alias("as_larger"))
    roles = sets.select(F.explode(F.array(F.struct((F.col("node") * 2).alias("role"), F.col("as_smaller").alias("least")),
                                          F.struct((F.col("node") * 2 + 1).alias("role"), F.col("as_larger").alias("least")))).alias("r")).select("r.*")
    crowded = met.filter("crowded is not null").select(F.col("a").alias("role"), "crowded")
    hidden = cut_lineage(crowded.groupBy("role").agg(F.count("*").alias("hidden")).join(roles, "role"))
    members = crowded.join(hidden.filter("hidden >= least"), "role", "left_semi") \
        .select(F.shiftright("role", 1).alias("a"), (-1 - F.col("crowded")).alias("b"))
    # Of the blocks shared at least, some may be hidden in crowds.
    pairs = met.filter("b is not null").groupBy("a", "b").agg(F.sum("n").alias("n"))
    least = sets.join(hidden.select(F.shiftright("role", 1).alias("node"), "hidden").where("role % 2 = 0"), "node", "left") \
        .select(F.col("node").alias("a"), (F.col("as_smaller") - F.coalesce("hidden", F.lit(0))).alias("least"))
    return pairs.join(least, "a").filter("n >= least").select("a", "b").union(members)


def joined(nodes: list[int], sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect those of the given sets that are similar, directly or through others."""
    size = np.array([len(s) for s in sets])
    bits = max(256, 1 << int(2 * size.max()).bit_length())
    sketches = np.stack([np.packbits(np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1)
                         for s in sets]).view(np.uint64)
    group = np.arange(len(sets))
    # Start from the set most like all: in a crowd of near copies it joins the most.
    usual = np.zeros(bits)
    for k in range(0, len(sets), 256):
        usual += np.unpackbits(sketches[k:k + 256].view(np.uint8), axis=1).sum(axis=0)
    usual = np.packbits(usual * 2 > len(sets)).view(np.uint64)
    for i in np.argsort(np.bitwise_count(sketches ^ usual).sum(axis=1), kind="stable"):
        others = np.flatnonzero((group != group[i]) & (size * 100 >= size[i] * PERCENT) & (size * PERCENT <= size[i] * 100))
        differ = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        # share / union >= p / 100, where the sets differ in (sizes - 2 * share) places
        for j in others[differ * (100 + PERCENT) <= (size[others] + size[i]) * (100 - PERCENT)]:
            if group[i] != group[j]:
                a, b = sets[i], sets[j]
                at = np.searchsorted(a, b)
                share = int((a[np.minimum(at, len(a) - 1)] == b).sum())
                if 100 * share >= PERCENT * (len(a) + len(b) - share):
                    group[group == group[j]] = group[i]
                    yield nodes[i], nodes[j]


def similar_sets(texts: DataFrame) -> DataFrame:
    """Links (a, b) between the nodes whose texts are similar.

    ``texts`` has tile, cluster, node and text (binary); the texts of one cluster and tile are compared.
    """
    def run(table: pa.Table) -> pa.Table:
        hashes, links = WordHashes(), []
        rows = sorted(zip(*(table[c].to_pylist() for c in ("cluster", "node")), range(len(table))))
        for _, same in groupby(rows, key=lambda r: r[0]):
            sets = {node: shingle_set(table["text"][k].as_py(), hashes) for _, node, k in same}
            if len(sets) > 1:
                links += joined([*sets], [*sets.values()])
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return texts.groupBy("tile").applyInArrow(run, "a long, b long")


def tiles(members: DataFrame) -> DataFrame:
    """Add ``tile`` to members (cluster, node, n_shingles): which texts are compared together.

    Small clusters share a tile.  Larger ones are cut into parts, and each two parts meet in one.
    """
    sizes = cut_lineage(members.groupBy("cluster").agg(F.sum("n_shingles").alias("total")))
    total = sizes.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    shared = total // COMPARED_SHINGLES + 1
    parts = F.ceil(2 * F.col("total") / COMPARED_SHINGLES)
    own = F.pmod(F.xxhash64("node"), "parts")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    sized = members.join(sizes, "cluster").withColumn("parts", parts)
    small = sized.filter("parts <= 2").withColumn("tile", F.concat(F.lit("shared "), F.pmod(F.xxhash64("cluster"), F.lit(shared))))
    large = sized.filter("parts > 2").withColumn("own", own).withColumn("other", other) \
        .withColumn("tile", F.concat_ws(" ", "cluster", F.least("own", "other"), F.greatest("own", "other")))
    return small.select(*members.columns, "tile").union(large.select(*members.columns, "tile"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    Shingles are five words, A-Z lower-cased, parted by ASCII white space.  Documents
    are linked when at least 80 % of their distinct shingles, taken together, are in
    both; ``component_id`` is the smallest doc_id that links reach.  Null and empty texts
    have no shingles and no links.  Repeated rows are linked like any equal texts; rows
    without an id get the smallest one of their component, or null.
    """
    text = F.col("text").cast("binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = cut_lineage(profiles(texts, size // BUCKET_BYTES + 1))
    near = components(candidates(found))

    rows = found.filter("bucket is null").drop("bucket", "keys", "nodes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    sets = cut_lineage(rows.filter("node is not null").groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), first))
    clusters = near.select("node", F.col("root").alias("cluster")).union(near.select("root", "root").distinct())
    members = cut_lineage(sets.join(clusters, "node").select(
        "cluster", "node", "n_shingles", F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash")))
    compared = tiles(members)
    compared = texts.join(compared, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))) \
        .select("tile", "cluster", "node", "text")
    linked = components(similar_sets(compared))

    rooted = cut_lineage(sets.join(linked, "node", "left").select("node", "first.doc_id", F.coalesce("root", "node").alias("root")))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(rooted.join(least, "root").select("node", "component_id"), "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def joined_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of documents that share most of its shingles."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""A word n-gram model with deleted interpolation, and its score for every document.

A word's probability mixes two maximum-likelihood estimates: how often it follows
the word before it, and how often it occurs at all.  The mixing weight depends on
how often the word before was seen and is learned by expectation-maximisation on
the counts of training documents that were set aside.

Texts are numbered in chunks of bounded size.  Every chunk sends its distinct words
and word pairs, with their counts, to the range of hashes they fall in, and gets
back the counts of the whole corpus in the order it asked.  So a frequent word or
pair costs one entry per chunk, and no table of counts is broadcast.  Words are told
apart by 64-bit hashes: among a hundred million, the odds that any two are mistaken
for each other are below one in a thousand.  Pairs have shorter hashes, which grow
with the corpus so that one pair in a million is mistaken for another.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.session import cut_lineage

FOLDS, HELD_OUT_FOLD, WEIGHTS_FOLD = 7, 2, 3
CHUNK_WORDS = 1 << 19  # words numbered together
RANGE_KEYS = 1 << 22  # words or pairs counted together, at most about
SLICE_BYTES = 1 << 20  # of a long text, split into words at once
SPACE = re.compile(rb"[ \t-\r]")
END = b""  # the end of a text, among its words; also stands before the first one
# Contexts are bucketed by the logarithm of their frequency.
BUCKETS = 40
# Steps in which a doubling of the ratio between the two estimates is told apart.
RATIO_STEPS = 16

# What a document serves for: estimates, their weights, or neither.
FITTED, SET_ASIDE, HELD_OUT = range(3)

CHUNK = "chunk long, use long, words binary, kinds long, tokens binary, rows array<long>, doc_ids array<long>, lengths array<long>"


def fold_of(doc_id: Column) -> Column:
    """Documents are dealt to folds by their id; those without one go to the first."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(0))


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as planes of bytes, without the high ones that none of them needs, and compressed."""
    used = max((int(numbers.max()).bit_length() + 7) // 8, 1)
    planes = np.ascontiguousarray(numbers, numbers.dtype).view(np.uint8).reshape(-1, 8)[:, :used].T
    squeeze = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return squeeze.compress(planes.tobytes()) + squeeze.flush()


def unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(-1, n)
    out = np.zeros((n, 8), np.uint8)
    out[:, :len(planes)] = planes.T
    return out.view("<i8").ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending unsigned keys by their differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(unpacked(data, n).view("<u8"))


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text and its end, each piece led by the word before it."""
    at, before = 0, END
    while True:
        space = SPACE.search(text, at + SLICE_BYTES)
        words = text[at:space.start() if space else len(text)].lower().split()
        if not space:
            words.append(END)
        if words:
            yield [before, *words]
            before = words[-1]
        if not space:
            return
        at = space.end()


class Numbering:
    """Texts of one chunk, their words numbered as they come."""

    def __init__(self):
        self.number: defaultdict[bytes, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.tokens, self.about, self.size = [], [], 0

    def add(self, row: int, doc_id: int | None, words: list[bytes]) -> None:
        self.tokens.append(np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)))
        self.about.append((row, doc_id, len(words)))
        self.size += len(words)

    def closed(self, chunk: int, use: int) -> pa.RecordBatch:
        """A row in which numbers stand for the sorted hashes in ``words``."""
        from xxhash import xxh64_intdigest

        hashes, place = np.unique(np.fromiter(map(xxh64_intdigest, self.number), "<u8", len(self.number)), return_inverse=True)
        values = (chunk, use, packed_keys(hashes), len(hashes), packed(place[np.concatenate(self.tokens)]), *zip(*self.about))
        types = [pa.int64()] * 2 + [pa.binary(), pa.int64(), pa.binary()] + [pa.list_(pa.int64())] * 3
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                          names=[c.split()[0] for c in CHUNK.split(", ")])


def numbered(docs: DataFrame, chunk_words: int) -> DataFrame:
    """Chunks of texts that serve for the same; a long text may be spread over several."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = row = TaskContext.get().partitionId() << 32
        open_chunks = [Numbering() for _ in range(3)]
        for batch in batches:
            for column in zip(*batch.columns):
                doc_id, use, text = (x.as_py() for x in column)
                for words in pieces(text or b""):
                    open_chunks[use].add(row, doc_id, words)
                    if open_chunks[use].size >= chunk_words:
                        yield open_chunks[use].closed(chunk, use)
                        open_chunks[use], chunk = Numbering(), chunk + 1
                row += 1
        for use, last in enumerate(open_chunks):
            if last.size:
                yield last.closed(chunk + use, use)

    fold = fold_of(F.col("doc_id"))
    use = F.when(fold == HELD_OUT_FOLD, HELD_OUT).when(fold == WEIGHTS_FOLD, SET_ASIDE).otherwise(FITTED)
    return docs.select(F.col("doc_id").cast("long"), use, F.col("text").cast("binary")).mapInArrow(run, CHUNK)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist())


class Chunk(NamedTuple):
    """Words of a chunk with the word before each, and the piece they belong to."""

    words: np.ndarray  # sorted hashes
    before: np.ndarray  # number of the word before
    word: np.ndarray
    pairs: np.ndarray  # sorted hashes of the distinct pairs
    pair: np.ndarray  # number of the pair
    piece: np.ndarray


def opened(row: dict, pair_bits: int) -> Chunk:
    lengths, words = np.array(row["lengths"]), unpacked_keys(row["words"], row["kinds"])
    tokens = unpacked(row["tokens"], lengths.sum())
    inner = np.ones(len(tokens), bool)
    inner[np.cumsum(lengths) - lengths] = False
    at = np.flatnonzero(inner)
    before, word = tokens[at - 1], tokens[at]
    key = words[before] * np.uint64(0x9E3779B97F4A7C15) + words[word]
    key = (key ^ key >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    pairs, pair = np.unique(key >> np.uint64(64 - pair_bits), return_inverse=True)
    return Chunk(words, before, word, pairs, pair, np.repeat(np.arange(len(lengths)), lengths - 1))


def asked(chunks: DataFrame, ranges: int, pair_bits: int) -> DataFrame:
    """Every chunk's distinct words (``pairs`` false) and pairs by range of hashes, with its own counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            c, out = opened(row, pair_bits), []
            for pairs, keys, place, bits in (False, c.words, c.word, 64), (True, c.pairs, c.pair, pair_bits):
                n = np.bincount(place, minlength=len(keys))
                part = (keys << np.uint64(64 - bits) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(keys)]
                out += [(pairs, int(part[a]), row["chunk"], row["use"], b - a, packed_keys(keys[a:b]), packed(n[a:b]))
                        for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*out), types)], names=names)

    names = ["pairs", "part", "chunk", "use", "size", "keys", "n"]
    types = [pa.bool_()] + [pa.int64()] * 4 + [pa.binary()] * 2
    return chunks.select("chunk", "use", "words", "kinds", "tokens", "lengths").mapInArrow(
        run, "pairs boolean, part long, chunk long, use long, size long, keys binary, n binary")


def answered(table: pa.Table) -> pa.Table:
    """Counts over the corpus for all that chunks asked in one range, in their order.

    ``trained`` counts all training texts, ``fitted`` those not set aside, and only
    for chunks that are.  The first row has the number of distinct words with such counts.
    """
    size, use = (table[c].to_numpy() for c in ("size", "use"))
    found, place = np.unique(np.concatenate([unpacked_keys(k.as_py(), n) for k, n in zip(table["keys"], size)]), return_inverse=True)
    n, use_of = np.concatenate([unpacked(k.as_py(), n) for k, n in zip(table["n"], size)]), np.repeat(use, size)
    fitted, trained = (np.bincount(place, n * (use_of <= last), len(found)).astype(np.int64) for last in (FITTED, SET_ASIDE))
    asks = np.split(place, np.cumsum(size)[:-1])
    single = not table["pairs"][0].as_py()
    kinds = [[int(np.count_nonzero(c)) * single] + [0] * (len(size) - 1) for c in (fitted, trained)]
    return pa.table({
        **{c: table[c] for c in ("pairs", "part", "chunk", "size")},
        "fitted": pa.array([packed(fitted[a]) if u == SET_ASIDE else None for a, u in zip(asks, use)], pa.binary()),
        "trained": pa.array([packed(trained[a]) for a in asks], pa.binary()),
        "fitted_kinds": pa.array(kinds[0], pa.int64()), "trained_kinds": pa.array(kinds[1], pa.int64())})


ANSWER = ("pairs boolean, part long, chunk long, size long, fitted binary, trained binary, "
          "fitted_kinds long, trained_kinds long")


class Estimates(NamedTuple):
    """For every word of a chunk: its count and its probability without context, how many times
    as likely its context makes it, and the bucket of that context (0: never seen)."""

    count: np.ndarray
    alone: np.ndarray
    ratio: np.ndarray
    bucket: np.ndarray


def estimates(chunk: Chunk, answers: list[dict], counts: str, total: int) -> Estimates:
    """``counts`` names those to use; ``total`` is their sum plus the number of distinct words."""
    words, pairs = (np.concatenate([unpacked(a[counts], a["size"]) for a in answers if a["pairs"] == kind])
                    for kind in (False, True))
    n, seen = words[chunk.word], words[chunk.before]
    alone = (n + 1) / (total + 1)
    return Estimates(n, alone, pairs[chunk.pair] / np.maximum(seen, 1) / alone,
                     np.minimum(np.ceil(np.log2(seen + 1)).astype(int), BUCKETS - 1))


def observed(chunks: DataFrame, pair_bits: int, total: int) -> DataFrame:
    """How often words of ``chunks`` (``n``) have each ratio between the estimates, by context bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = 128 * RATIO_STEPS
        found = np.zeros(BUCKETS * steps, np.int64)
        for row in rows_of(batches):
            e = estimates(opened(row, pair_bits), row["answers"], "fitted", total)
            step = np.where(e.ratio > 0, np.rint(RATIO_STEPS * (np.log2(np.maximum(e.ratio, 2.0 ** -60)) + 64)), 0)
            found += np.bincount(e.bucket * steps + step.astype(int), minlength=len(found))
        used = np.flatnonzero(found)
        yield pa.record_batch({"bucket": pa.array(used // steps), "step": pa.array(used % steps), "n": pa.array(found[used])})

    return chunks.mapInArrow(run, "bucket long, step long, n long").groupBy("bucket", "step").agg(F.sum("n").alias("n"))


def learned_weights(seen: pa.Table) -> np.ndarray:
    """Weight of the estimate with context for every bucket, by expectation-maximisation."""
    bucket, step, n = (seen[c].to_numpy() for c in ("bucket", "step", "n"))
    ratio = np.where(step > 0, 2.0 ** (step / RATIO_STEPS - 64), 0)
    weight, total = np.full(BUCKETS, 0.5), np.bincount(bucket, n, BUCKETS)
    for _ in range(50):
        share = weight[bucket] * ratio
        share /= share + 1 - weight[bucket]
        # One virtual word on each side keeps the weights between 0 and 1.
        weight = (np.bincount(bucket, n * share, BUCKETS) + 1) / (total + 2)
    weight[0] = 0
    return weight


def score(docs: DataFrame, chunk_words: int = CHUNK_WORDS, range_keys: int = RANGE_KEYS) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) with a model of the training folds.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (words
    by their smoothed frequency) and score.  Null texts are empty: an end mark.
    Repeated rows are scored, and counted, one by one.  The two sizes bound what a
    task holds at once and don't change the result.
    """
    chunks = cut_lineage(numbered(docs, chunk_words))
    words = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n - 1)
    n = {r.use: r.n for r in chunks.groupBy("use").agg(F.sum(words).alias("n")).collect()}
    fitted_tokens, train_tokens, all_tokens = accumulate(n.get(use, 0) for use in range(3))
    pair_bits = min(all_tokens.bit_length() + 20, 64)
    answers = asked(chunks, all_tokens // range_keys + 1, pair_bits).groupBy("pairs", "part").applyInArrow(answered, ANSWER)
    # Ranges in ascending order give the counts in the order of the sorted hashes.
    answers = cut_lineage(answers.groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("pairs", "part", "size", "fitted", "trained"))).alias("answers"),
        F.sum("fitted_kinds").alias("fitted_kinds"), F.sum("trained_kinds").alias("trained_kinds")))
    kinds = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("fitted_kinds", "trained_kinds"))).first()
    chunks = chunks.join(answers.select("chunk", "answers"), "chunk")
    weight = learned_weights(
        observed(chunks.filter(F.col("use") == SET_ASIDE), pair_bits, fitted_tokens + kinds.fitted_kinds).toArrow())
    total = train_tokens + kinds.trained_kinds

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            chunk = opened(row, pair_bits)
            e = estimates(chunk, row["answers"], "trained", total)
            mixed = e.alone * (weight[e.bucket] * e.ratio + 1 - weight[e.bucket])
            known, base, full = (np.bincount(chunk.piece, x) for x in (e.count > 0, np.log10(e.alone), np.log10(mixed)))
            yield pa.record_batch({
                "row": pa.array(row["rows"], pa.int64()), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "held_out": pa.array([row["use"] == HELD_OUT] * len(known)),
                "n_tokens": pa.array([k - 1 for k in row["lengths"]], pa.int64()),
                "n_known": pa.array(known.astype(np.int64)), "base_score": pa.array(base), "score": pa.array(full)})

    found = chunks.mapInArrow(run, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
                                   "base_score double, score double")
    return found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score")).drop("row")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents."""
    return score(spark.read.parquet(f"{tables_dir}/documents.parquet"))

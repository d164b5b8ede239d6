"""Entropy-coded archive of a corpus's token ids, in ascending document order.

The archive is a Parquet table of blocks that Spark commits and splits like any
other: each row holds whole documents, their ids coded with frequencies shared
by the whole archive, checkpoints for decoding parts of a block by themselves,
and a checksum.  The table of frequencies lies beside the blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.llm.rans import Codec, shares
from zonal.llm.tokens import text_encoder, word_tokenizer_file
from zonal.session import run_folder

BLOCK_TOKENS = 1 << 21
BLOCKS = ("file int, block int, first_token long, n_tokens long, crc32 long, doc_ids array<long>, "
          "doc_tokens array<long>, stream binary, segment_words array<long>, segment_states array<binary>")
BLOCK_TYPES = pa.schema([
    ("file", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
    ("crc32", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("stream", pa.binary()), ("segment_words", pa.list_(pa.int64())), ("segment_states", pa.list_(pa.binary()))])


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian, 16 bits each if all ids fit), closed by the end id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer), np.uint32(end_id).tobytes()
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                ids = [np.frombuffer(encode(t) + end, "<u4") for t in part.column(1).to_pylist()]
                wide = any(len(x) and x.max() > 0xFFFF for x in ids)
                yield pa.record_batch({
                    "doc_id": part.column(0), "wide": pa.array([wide] * len(ids)),
                    "ids": pa.array([x.astype("<u4" if wide else "<u2").tobytes() for x in ids], pa.binary())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(run, "doc_id long, wide boolean, ids binary")


def _ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u4" if wide else "<u2")
            for wide, x in zip(batch["wide"].to_pylist(), batch["ids"].to_pylist())]


def token_counts(tokens: DataFrame) -> DataFrame:
    """How often each id occurs; summed per task before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            new = np.bincount(np.concatenate([np.empty(0, np.uint16), *_ids(batch)]))
            if len(new) > len(counts):
                counts = np.pad(counts, (0, len(new) - len(counts)))
            counts[:len(new)] += new
        used = np.flatnonzero(counts)
        yield pa.record_batch({"token": pa.array(used, pa.int64()), "n": pa.array(counts[used], pa.int64())})

    return tokens.mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def codec_of(counts: DataFrame) -> Codec:
    """The codec for a table of counts; its size is bounded by the tokenizer's vocabulary."""
    rows = counts.orderBy("token").collect()
    table = np.zeros(max((r.token for r in rows), default=0) + 1, np.int64)
    for r in rows:
        table[r.token] = r.n
    return Codec(shares(table))


def write_archive(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the blocks and the frequency table of ``docs`` (doc_id, text) under ``folder``.

    A null text counts as empty; every document gets the end id.  Rows without
    an id come first; repeated rows stay.
    """
    spark = docs.sparkSession
    tokenized(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    token_counts(tokens).coalesce(1).write.parquet(f"{folder}/frequencies")
    codec = spark.sparkContext.broadcast(codec_of(spark.read.parquet(f"{folder}/frequencies")).share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, file = Codec(codec.value), TaskContext.get().partitionId()
        held, ids, block, first, size = [], [], 0, 0, 0

        def flush() -> pa.RecordBatch:
            symbols = np.concatenate(ids)
            stream, words, states = code.encode(symbols)
            return pa.RecordBatch.from_pylist([{
                "file": file, "block": block, "first_token": first, "n_tokens": len(symbols),
                "crc32": zlib.crc32(symbols.astype("<u4")), "doc_ids": held, "doc_tokens": [len(x) for x in ids],
                "stream": stream, "segment_words": words, "segment_states": states}], BLOCK_TYPES)

        for batch in batches:
            for doc, x in zip(batch["doc_id"].to_pylist(), _ids(batch)):
                held.append(doc)
                ids.append(x)
                size += len(x)
                if size >= BLOCK_TOKENS:
                    yield flush()
                    held, ids, block, first, size = [], [], block + 1, first + size, 0
        if ids:
            yield flush()

    tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, BLOCKS) \
        .write.option("compression", "none").parquet(f"{folder}/blocks")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of an archive: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.  A block whose checksum
    differs fails the job.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    share = spark.sparkContext.broadcast(codec_of(spark.read.parquet(f"{folder}/frequencies")).share)
    files = blocks.groupBy("file").agg(F.sum("n_tokens").alias("n"))  # one row per file
    before = F.sum("n").over(Window.orderBy("file")) - F.col("n")
    files = files.select("file", before.alias("tokens_before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Codec(share.value)
        for batch in batches:
            for k in range(batch.num_rows):
                b = batch.slice(k, 1).to_pylist()[0]
                ids = code.decode_block(b["stream"], b["segment_words"], b["segment_states"], b["n_tokens"])
                if zlib.crc32(ids.astype("<u4")) != b["crc32"]:
                    raise ValueError(f"checksum of block {b['block']} in file {b['file']} differs")
                ends = np.cumsum(b["doc_tokens"])
                starts = ends - b["doc_tokens"]
                yield pa.record_batch({
                    "doc_id": pa.array(b["doc_ids"], pa.int64()),
                    "start": pa.array(starts + (b["first_token"] + b["tokens_before"]), pa.int64()),
                    "n_tokens": pa.array(b["doc_tokens"], pa.int64()),
                    "ids": pa.array([ids[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary())})

    return blocks.join(F.broadcast(files), "file") \
        .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def archived_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all documents, read them back and describe each one's ids."""
    folder = run_folder(spark, "token-archive")
    write_archive(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, word_tokenizer_file(), end_id=1)
    return read_archive(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

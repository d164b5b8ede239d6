"""Harmonic packing of documents into training sequences of a fixed capacity.

A piece of ``n`` tokens belongs to class ``k = capacity // n``: exactly ``k`` such
pieces fill one sequence.  Every worker fills the sequences of each class by
itself, so nothing is shuffled.  Documents may be cut, which lets pieces have
nearly the largest length of their class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.tokens import text_encoder, word_tokenizer_file

CAPACITY = 4096
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
PIECE_TYPES = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64())
                         for c in PIECES.split(", ")])


def cuts(n: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Lengths into which ``n`` tokens are cut, each with its class.

    A rest stays whole if it lacks at most 1/64 of its class's largest length,
    or is shorter than 1/64 of a sequence.  Otherwise a full piece of the next
    class is cut off.
    """
    while n:
        k = max(1, capacity // n)
        largest = capacity // k
        if n < largest and n > capacity // 64 and (largest - n) * 64 > largest:
            k += 1
            largest = capacity // k
        yield min(n, largest), k
        n -= min(n, largest)


def binary_parts(n: int) -> list[int]:
    """The powers of two that make up ``n``, largest first."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


class Packer:
    """Places pieces of token ids; holds at most one open sequence per class."""

    def __init__(self, worker: int, capacity: int):
        self.capacity, self.next_id = capacity, worker << 40
        self.open: dict[int, list] = defaultdict(list)

    def _sequence(self, pieces: list) -> list[dict]:
        rows, offset = [], 0
        for doc, start, total, ids in pieces:
            rows.append({"doc_id": doc, "start": start, "length": len(ids), "doc_tokens": total,
                         "sequence_id": self.next_id, "offset": offset, "ids": ids.tobytes()})
            offset += len(ids)
        self.next_id += 1
        return rows

    def add(self, doc: int | None, ids: np.ndarray) -> list[dict]:
        """Rows of the sequences that this document completes."""
        rows, start = [], 0
        for n, k in cuts(len(ids), self.capacity):
            self.open[k].append((doc, start, len(ids), ids[start:start + n]))
            start += n
            if len(self.open[k]) == k:
                rows += self._sequence(self.open.pop(k))
        return rows

    def close(self) -> list[dict]:
        """Join what the classes have left into full sequences.

        The last one is divided at powers of two, lengths that need no padding.
        """
        left = [piece for k in sorted(self.open) for piece in self.open[k]]
        total = sum(len(p[3]) for p in left)
        sizes = [self.capacity] * (total // self.capacity) + binary_parts(total % self.capacity)
        rows, at = [], 0
        for size in sizes:
            pieces = []
            while size:
                doc, start, of, ids = left[at]
                pieces.append((doc, start, of, ids[:size]))
                if len(ids) > size:
                    left[at] = doc, start + size, of, ids[size:]
                else:
                    at += 1
                size -= len(pieces[-1][3])
            rows += self._sequence(pieces)
        return rows


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with their sequence and offset there.

    ``ids`` holds little-endian unsigned 32-bit token ids.  Null texts count as
    empty and yield their end id alone.  ``sequence_id`` is unique, not gapless.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer), np.uint32(end_id).tobytes()
        packer = Packer(TaskContext.get().partitionId(), capacity)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                rows = []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    rows += packer.add(doc, np.frombuffer(encode(text) + end, "<u4"))
                yield pa.RecordBatch.from_pylist(rows, PIECE_TYPES)
        yield pa.RecordBatch.from_pylist(packer.close(), PIECE_TYPES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents; one row per piece with a checksum of its ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack(docs, word_tokenizer_file(), end_id=2) \
        .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

"""Find the documents in flat token files that have no index.

Files hold ids of a fixed width, documents closed by an end id.  Blocks of all
files are searched independently; a running count and the last end before each
block then tell where the documents that cross block borders began.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.session import cut_lineage
from zonal.sources.files import file_system

BLOCK_BYTES = 32 << 20
BLOCKS_PER_TASK = 8  # of very many blocks; few blocks get a task each


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` of the .bin files in a folder; their content isn't read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select("path", "length")


def block_ends(files: DataFrame, end_ids: Sequence[int], width: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path``, ``offset`` and the ``ends`` of documents in each block, in tokens from the file's start.

    An end is the place after an end id.  The end of a file closes its last document.
    """
    step = max(block_bytes // width, 1) * width
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length"), F.lit(step).cast("long"))).alias("offset")) \
        .filter(F.col("offset") < F.col("length"))
    n = files.agg(F.sum(F.ceil(F.col("length") / step))).first()[0] or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, offset in zip(*(c.to_pylist() for c in batch.columns)):
                if length % width:
                    raise ValueError(f"{path} has {length} bytes, not a multiple of {width}")
                system, at = file_system(path)
                with system.open_input_file(at) as file:
                    ids = np.frombuffer(file.read_at(min(step, length - offset), offset), f"<u{width}")
                found = ids == end_ids[0] if len(end_ids) == 1 else np.isin(ids, end_ids)
                ends = np.flatnonzero(found) + (offset // width + 1)
                if offset + len(ids) * width == length and not found[-1]:
                    ends = np.append(ends, length // width)
                yield pa.record_batch({"path": pa.array([path]), "offset": pa.array([offset]),
                                       "ends": pa.array([ends], pa.list_(pa.int64()))})

    tasks = max(min(n, 16 * files.sparkSession.sparkContext.defaultParallelism), n // BLOCKS_PER_TASK)
    return blocks.repartition(int(tasks)).mapInArrow(run, "path string, offset long, ends array<long>")


def document_spans(files: DataFrame, end_ids: Sequence[int], width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path``, ``number`` (from 0 in its file), ``start`` and ``n_tokens`` of every document.

    ``n_tokens`` includes the end id.  Empty files have no documents.
    """
    found = cut_lineage(block_ends(files, end_ids, width, block_bytes))
    earlier = Window.partitionBy("path").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select("path", "offset", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("open"))
    # A document begins where the one before it ends.
    starts = F.slice(F.concat(F.array("open"), "ends"), F.lit(1), F.size("ends"))
    return found.join(stitched, ["path", "offset"]) \
        .select("path", "before", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("k", "d")) \
        .select("path", (F.col("before") + F.col("k")).alias("number"), "d.start", (F.col("d.end") - F.col("d.start")).alias("n_tokens"))

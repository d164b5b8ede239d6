"""Session-level helpers: where jobs may write, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Broadcast a dimension only when its estimated size stays below this bound.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024


def shared_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and job output.

    The cluster names it in ``spark.checkpoint.dir``; it is read from the
    session.  Only a local session may leave it out: it gets a fresh folder,
    registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            return sc_dir.rsplit("/", 1)[0]
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="zonal-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/zonal-runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder, read back.

    The table survives the loss of executors (unlike cached or locally
    checkpointed data) and costs one job; an RDD checkpoint would compute
    the plan twice.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/zonal-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def file_stamps(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of every file below ``path``, on any file system."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(at, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def estimated_bytes(df: DataFrame, array_col: str | None = None,
                    row_bytes: int = 64, element_bytes: int = 40) -> int:
    """Upper estimate of a small table's size, from one aggregate row."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if array_col:
        aggs.append(F.coalesce(F.sum(F.size(array_col)), F.lit(0)).alias("m"))
    row = df.agg(*aggs).first()
    n = row["n"] or 0
    m = row["m"] if array_col else 0
    return n * row_bytes + max(m, 0) * element_bytes

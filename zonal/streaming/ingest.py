"""Layers arriving as a stream of files.

Both jobs read a folder of Parquet files with Structured Streaming and a
declared schema, and process each micro-batch as an ordinary DataFrame in
``foreachBatch``.  Exactly-once output comes from two things Spark gives:

* the checkpoint records which files each batch holds, so a restarted job
  resumes after the last committed batch and replays an unfinished one with
  the same files;
* every batch writes its output into its own ``batch=<id>`` partition in
  overwrite mode, so a replayed batch replaces what an interrupted run of it
  may have left, instead of adding to it.

Files whose own schema does not match the declared one are set aside: they
are listed in a ``rejected`` table, and their rows are not ingested.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.functions.geometry import single_point, wkb_to_geometry, with_positions
from zonal.operators.spatial import ZoneIndex, assign
from zonal.plans.silver import silver_layer


FILES_PER_BATCH = 1000


@dataclass
class StreamPaths:
    """Folders owned by one streaming job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/table"

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"


def _same_fields(actual: T.StructType, declared: T.StructType) -> bool:
    """Same column names and types (nullability aside)."""
    a = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    d = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    return a == d


def _file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    """The paths of arriving files.  Their columns aren't read here, so a file
    with other types can't stop the stream."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
            .select(F.col("_metadata.file_path").alias("file")))


def _good_rows(batch: DataFrame, declared: T.StructType, paths: StreamPaths, batch_id: int) -> DataFrame:
    """The rows of the batch's files that match the declared schema.

    At most ``files_per_batch`` file names reach the driver; the footers are
    read by tasks.  Others are listed in the batch's part of ``rejected``.
    """
    spark = batch.sparkSession
    files = [unquote(r.file) for r in batch.distinct().collect()]  # names come encoded
    bad = [f for f in files if not _same_fields(spark.read.parquet(f).schema, declared)]
    if bad:
        write_batch(spark.createDataFrame([(f,) for f in bad], "file string"), paths.rejected, batch_id)
    good = [f for f in files if f not in bad]
    return spark.read.schema(declared).parquet(*good) if good else spark.createDataFrame([], declared)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def run_silver_ingest(spark: SparkSession, source: str, schema: T.StructType, root: str,
                      files_per_batch: int = FILES_PER_BATCH) -> StreamPaths:
    """Ingest every file now present into the layer's silver table, then stop.

    Rows are standardised as in the silver layer job (geometry as WKB in
    EPSG:4326).  Calling it again later picks up only new files.
    """
    paths = StreamPaths(root)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        good = _good_rows(batch, schema, paths, batch_id)
        write_batch(silver_layer(good), paths.output, batch_id)

    q = (_file_stream(spark, source, schema, files_per_batch).writeStream
         .foreachBatch(batch_fn).option("checkpointLocation", paths.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return paths


def read_silver(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.output)


def silver_points(silver: DataFrame, key: str = "id") -> DataFrame:
    """Key, geometry type and the point's lon/lat of silver rows."""
    g = wkb_to_geometry(F.col("geometry"))
    pt = single_point(g)
    return silver.select(key, g["type"].alias("geom_type"), pt["x"].alias("lon"), pt["y"].alias("lat"))


def run_zone_counts(spark: SparkSession, source: str, schema: T.StructType, index: ZoneIndex,
                    root: str, zone_col: str = "coddistrit",
                    files_per_batch: int = FILES_PER_BATCH) -> StreamPaths:
    """Keep per-zone row counts of a file stream current, then stop.

    Each batch is assigned to zones (broadcast index, no shuffle of the
    points) and counted map-side.  It publishes a new version of the table: the
    one before it plus its own counts.  A repeated batch replaces its version.
    """
    paths = StreamPaths(root)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        good = _good_rows(batch, schema, paths, batch_id)
        pts = with_positions(good.select("geometry"), "geometry", drop=True)
        counts = (assign(pts, index, "pos", zone_col).filter(F.col(zone_col).isNotNull())
                  .groupBy(zone_col).agg(F.count(F.lit(1)).alias("n")))
        before = latest_version(batch.sparkSession, paths, f"{zone_col} string, num_viviendas long", before=batch_id)
        total = (before.unionByName(counts.withColumnRenamed("n", "num_viviendas")).groupBy(zone_col)
                 .agg(F.sum("num_viviendas").cast("long").alias("num_viviendas")))
        total.write.mode("overwrite").parquet(f"{paths.output}/v={batch_id}")

    q = (_file_stream(spark, source, schema, files_per_batch).writeStream
         .foreachBatch(batch_fn).option("checkpointLocation", paths.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return paths


def latest_version(spark: SparkSession, paths: StreamPaths, schema: str, before: int | None = None) -> DataFrame:
    """The newest complete version of a job's output, or an empty table."""
    path = spark._jvm.org.apache.hadoop.fs.Path(paths.output)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    done = [int(st.getPath().getParent().getName()[2:])
            for st in fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(path, "v=*/_SUCCESS")) or []]
    done = [v for v in done if before is None or v < before]
    return spark.read.schema(schema).parquet(f"{paths.output}/v={max(done)}") if done else spark.createDataFrame([], schema)


def read_zone_counts(spark: SparkSession, paths: StreamPaths, zone_col: str = "coddistrit") -> DataFrame:
    """The latest published counts."""
    return latest_version(spark, paths, f"{zone_col} string, num_viviendas long")

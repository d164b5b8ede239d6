"""Facility counts per zone that follow corrections, withdrawals and returns.

Changes arrive as files, in any order and perhaps twice.  For each record the highest
version seen counts.  Each batch is assigned to zones and compared with the table of
records: a newer version takes the record off the zones where it stood and puts it into
those where it stands now.  These moves are appended to the table of records and added to
the counts, so the work is a few joins and groupings over all cores, however many records
there are.  Progress, records and counts survive stops, see :mod:`zonal.streaming.ingest`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.geometry import with_positions
from zonal.operators.spatial import ZoneIndex, assign
from zonal.streaming.ingest import FILES_PER_BATCH, StreamPaths, latest_version, write_batch

# ``geometry`` is GeoJSON text in the zones' coordinates; a withdrawn record needs none.
CHANGES = "layer string, id long, version int, withdrawn boolean, geometry string"
# A record's newest version in a batch, the zones where it stands since, and those it left.
MOVES = "layer string, id long, version int, zones array<string>, left array<string>, batch long"


def _moves(changes: DataFrame, known: DataFrame, index: ZoneIndex) -> DataFrame:
    """Records of which a newer version came, with the zones they enter and leave."""
    place = F.when(~F.coalesce("withdrawn", F.lit(False)), F.col("geometry"))
    # Changes may differ under one version: ``mark`` tells them apart, and one counts.
    placed = with_positions(changes.select("layer", "id", "version", place.alias("geometry"), F.xxhash64(place).alias("mark")),
                            "geometry", drop=True)
    # Only a record's newest change is looked up in the zones.
    newest = placed.groupBy("layer", "id").agg(F.max(F.struct("version", "mark", "pos")).alias("v"))
    came = assign(newest.select("layer", "id", "v.version", "v.pos"), index, "pos", "zone") \
        .select("layer", "id", F.col("version").alias("newest"), F.lit(None).cast("int").alias("before"), "zone")
    stood = known.select("layer", "id", F.lit(None).cast("int").alias("newest"), F.col("version").alias("before"),
                         F.explode_outer("zones").alias("zone"))
    seen = came.union(stood).groupBy("layer", "id").agg(
        F.max("newest").alias("version"), F.max("before").alias("before"),
        F.collect_set(F.when(F.col("newest").isNotNull(), F.col("zone"))).alias("zones"),
        F.collect_set(F.when(F.col("before").isNotNull() & F.col("zone").isNotNull(), F.struct("before", "zone"))).alias("stood"))
    left = F.transform(F.filter("stood", lambda p: p["before"] == F.col("before")), lambda p: p["zone"])
    return seen.filter("version is not null and (before is null or version > before)") \
        .select("layer", "id", "version", "zones", left.alias("left"))


def run_live_counts(spark: SparkSession, source: str, index: ZoneIndex, root: str, zone_col: str = "coddistrit",
                    files_per_batch: int = FILES_PER_BATCH) -> StreamPaths:
    """Bring the counts up to date with every file of changes now in ``source``, then stop.

    Of changes with the same layer, id and version one counts.  Changes without an id or
    version are ignored.
    """
    paths = StreamPaths(root)
    schema = f"layer string, {zone_col} string, n long"
    changes = (spark.readStream.schema(CHANGES).option("maxFilesPerTrigger", files_per_batch).parquet(source)
               .filter("id is not null and version is not null"))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        def moves() -> DataFrame:
            return batch.sparkSession.read.schema(MOVES).parquet(paths.records)

        known = moves().filter(F.col("batch") < batch_id) if batch_id else batch.sparkSession.createDataFrame([], MOVES)
        write_batch(_moves(batch, known, index), paths.records, batch_id)
        signs = [moves().filter(F.col("batch") == batch_id).select("layer", F.explode(zones).alias(zone_col), F.lit(sign).alias("n"))
                 for zones, sign in (("zones", 1), ("left", -1))]
        before = latest_version(batch.sparkSession, paths, schema, before=batch_id)
        total = before.union(signs[0]).union(signs[1]).groupBy("layer", zone_col).agg(F.sum("n").alias("n")).filter("n <> 0")
        total.write.mode("overwrite").parquet(f"{paths.output}/v={batch_id}")

    changes.writeStream.foreachBatch(batch_fn).option("checkpointLocation", paths.checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()
    return paths


def read_live_counts(spark: SparkSession, paths: StreamPaths, zone_col: str = "coddistrit") -> DataFrame:
    """The latest published counts: layer, zone and ``n``, where it isn't 0."""
    return latest_version(spark, paths, f"layer string, {zone_col} string, n long")

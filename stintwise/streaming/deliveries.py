"""Incremental handling of vendor deliveries: latest stint telemetry from a stream, a keyed
upsert of pit stops, and validation with a quarantine.

Keeping "the rows with the greatest delivery time per key, exact repeats once" is
idempotent and order-independent: applying a delivery twice, or in any order, gives the
same table. Every write goes to a fresh folder that is only read once its ``_SUCCESS``
marker exists, so a restart can neither lose nor duplicate rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.operators.quality import STINT_KEY, STOP_KEY, extreme_delivery_per_key, tag_pit_stop_rejections
from stintwise.session import fresh_path, glob_paths
from stintwise.sources.tables import read_table, schema_of

log = logging.getLogger(__name__)


def _committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write finished (they hold a _SUCCESS marker)."""
    return [p.rsplit("/", 1)[0] for p in glob_paths(spark, f"{pattern}/_SUCCESS")]


TABLE_BUCKETS = 64


def _manifest(spark: SparkSession, table_root: str) -> tuple[int, dict[int, str]]:
    """The newest committed manifest of a keyed table: its version and bucket -> data folder."""
    manifests = _committed(spark, f"{table_root}/manifest=*")
    if not manifests:
        return 0, {}
    rows = spark.read.parquet(manifests[-1]).collect()
    version = int(manifests[-1].rsplit("manifest=", 1)[1].split("-")[0])
    return version, {r["bucket"]: r["path"] for r in rows}


def current_snapshot(spark: SparkSession, table_root: str, schema) -> DataFrame:
    """The current content of a keyed table, or an empty table."""
    _, buckets = _manifest(spark, table_root)
    if not buckets:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*sorted(buckets.values()))


def upsert_latest(
    deliveries: DataFrame, table_root: str, key: Sequence[str], buckets: int = TABLE_BUCKETS, near: Sequence[str] = ()
) -> DataFrame:
    """Merge deliveries into a keyed table: changed keys updated, new keys inserted.

    Rows live in hash buckets of the key. A merge rewrites only the buckets the deliveries
    touch, as the latest row per key over their current rows and the deliveries, into a new
    version folder, then commits a manifest naming every bucket's current folder. Rerunning
    on the same or overlapping deliveries yields the same content; an interrupted merge
    leaves the previous manifest current.

    ``near`` names the key columns that choose the bucket, by default all. Columns that deliveries of one time
    share, such as season and race, keep a merge to few buckets. All merges into a table use the same.
    """
    spark = deliveries.sparkSession
    schema = deliveries.schema
    bucket_of = F.pmod(F.xxhash64(*(near or key)), F.lit(buckets)).cast("int")
    version, manifest = _manifest(spark, table_root)
    incoming = deliveries.where("recorded_at is not null").withColumn("__bucket", bucket_of)
    touched = sorted(r[0] for r in incoming.select("__bucket").distinct().collect())
    old = [manifest[b] for b in touched if b in manifest]
    if old:
        current = spark.read.schema(schema).parquet(*old).withColumn("__bucket", bucket_of)
        incoming = current.unionByName(incoming)
    merged = extreme_delivery_per_key(incoming, key, latest=True)
    number = version + 1
    target = f"{table_root}/version={number:09d}-{uuid.uuid4().hex[:8]}"
    merged.write.partitionBy("__bucket").mode("errorifexists").parquet(target)
    manifest.update({b: f"{target}/__bucket={b}" for b in touched})
    rows = sorted(manifest.items())
    spark.createDataFrame(rows, "bucket int, path string").coalesce(1).write.mode("errorifexists").parquet(
        f"{table_root}/manifest={number:09d}-{uuid.uuid4().hex[:8]}"
    )
    return current_snapshot(spark, table_root, schema)


def stream_latest(
    spark: SparkSession, source: str, schema, key: Sequence[str], table_root: str, checkpoint: str,
    max_files_per_trigger: int | None = None, base_path: str | None = None, near: Sequence[str] = (),
) -> DataFrame:
    """Merge all new deliveries of a file stream into a keyed table and return its current content.

    Each micro-batch is upserted by :func:`upsert_latest`, which gives the same table for replayed batches and
    for late rows, so there is no watermark cut-off. The checkpoint lets a restarted stream resume at the first
    unfinished batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)

    def merge(batch: DataFrame, _: int) -> None:
        upsert_latest(batch, table_root, key, near=near)

    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_snapshot(spark, table_root, schema)


def stream_latest_stint_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-stint table, kept up to date from the telemetry file read as a stream of deliveries."""
    root = fresh_path(spark, "latest_stint")
    folder = folder.rstrip("/")
    return stream_latest(
        spark, f"{folder}/stint_telemetry*.parquet", schema_of("stint_telemetry"), STINT_KEY,
        f"{root}/table", f"{root}/checkpoint", base_path=folder, near=("season", "race_name"),
    )


def upsert_pit_stops(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Merge all pit stop deliveries into the stop table keyed by race, driver and stop."""
    root = table_root or fresh_path(spark, "pit_stop_table")
    return upsert_latest(read_table(spark, folder, "pit_stops"), root, STOP_KEY)


VALIDATED_COLUMNS = ("raceId", "driverId", "stop", "lap", "duration", "recorded_at", "duration_seconds", "reject_reason")


def validate_pit_stop_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tag every pit stop delivery with its first failing plausibility rule.

    Passing rows go to ``clean`` and rejected rows with their reason to ``quarantine``; the
    tagged rows are written once and both tables are split from that write.
    """
    root = out or fresh_path(spark, "pit_stop_validation")
    tagged = tag_pit_stop_rejections(read_table(spark, folder, "pit_stops")).select(*VALIDATED_COLUMNS)
    tagged.write.mode("errorifexists").parquet(f"{root}/tagged")
    written = spark.read.parquet(f"{root}/tagged")
    written.where(F.col("reject_reason").isNull()).drop("reject_reason").write.mode("errorifexists").parquet(f"{root}/clean")
    written.where(F.col("reject_reason").isNotNull()).write.mode("errorifexists").parquet(f"{root}/quarantine")
    log.info("pit stop validation written to %s", root)
    return written


__all__ = [
    "stream_latest_stint_telemetry",
    "upsert_pit_stops",
    "validate_pit_stop_rows",
    "stream_latest",
    "upsert_latest",
    "current_snapshot",
]

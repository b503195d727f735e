"""Candidate plans, capping and pairing, and the restart-safe delivery merges."""

from __future__ import annotations

from pyspark.sql import functions as F

from stintwise.operators import quality
from stintwise.session import fresh_path
from stintwise.sources.tables import read_table
from stintwise.streaming import deliveries


def test_upsert_is_idempotent_and_keeps_latest(spark, sf0001):
    root = fresh_path(spark, "test_upsert")
    stops = read_table(spark, sf0001, "pit_stops")
    first = deliveries.upsert_latest(stops, root, ("raceId", "driverId", "stop"))
    again = deliveries.upsert_latest(stops, root, ("raceId", "driverId", "stop"))
    assert _sorted(first.collect()) == _sorted(again.collect())
    keys = first.groupBy("raceId", "driverId", "stop").agg(F.countDistinct("recorded_at").alias("n"))
    assert keys.where("n > 1").count() == 0
    late = first.where("raceId % 7 = 0").withColumn("recorded_at", F.col("recorded_at") + F.expr("INTERVAL 30 DAYS"))
    after = deliveries.upsert_latest(late, root, ("raceId", "driverId", "stop"))
    assert after.count() == first.count()
    assert _sorted(after.where("raceId % 7 = 0").collect()) == _sorted(late.collect())


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_stream_keeps_the_latest_through_late_replayed_and_restarted_deliveries(spark, sf0001):
    root = fresh_path(spark, "test_stream")
    telemetry = read_table(spark, sf0001, "stint_telemetry")
    key = ("season", "race_name", "driver", "stint")

    def run():
        return deliveries.stream_latest(
            spark, f"{root}/in", telemetry.schema, key, f"{root}/table", f"{root}/checkpoint", max_files_per_trigger=2, near=key[:2]
        )

    middle = telemetry.selectExpr("percentile_approx(recorded_at, 0.5)").first()[0]
    newer, older = telemetry.where(F.col("recorded_at") >= middle), telemetry.where(F.col("recorded_at") < middle)
    newer.repartition(3).write.parquet(f"{root}/in")
    first = quality.extreme_delivery_per_key(newer, key)
    assert _sorted(run().collect()) == _sorted(first.collect())
    assert _sorted(run().collect()) == _sorted(first.collect())  # restarted without anything new
    older.union(newer.limit(50)).repartition(3).write.mode("append").parquet(f"{root}/in")  # late and repeated rows
    whole = _sorted(quality.extreme_delivery_per_key(telemetry, key).collect())
    assert _sorted(run().collect()) == whole
    replayed = deliveries.upsert_latest(older, f"{root}/table", key, near=key[:2])
    assert _sorted(replayed.collect()) == whole

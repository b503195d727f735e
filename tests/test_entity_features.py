"""Entity features and delivery rules on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stintwise.operators import features, quality
from stintwise.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _telemetry(spark, rows):
    """Telemetry rows from (season, race, driver, stint, compound, length, minutes after T0)."""
    cols = [c.strip().split(" ")[0] for c in SCHEMAS["stint_telemetry"].split(",")]
    full = []
    for season, race, driver, stint, compound, length, minutes in rows:
        rec = dict.fromkeys(cols)
        rec.update(season=season, race_name=race, driver=driver, stint=stint, tire_compound=compound, stint_length=length,
                   recorded_at=T0 + dt.timedelta(minutes=minutes))
        full.append(tuple(rec[c] for c in cols))
    return spark.createDataFrame(full, SCHEMAS["stint_telemetry"])


def test_opening_and_last_compound(spark):
    t = _telemetry(spark, [
        (2024, "R", "A", 2, "hard", 20.0, 0), (2024, "R", "A", 1, "S", 10.0, 0), (2024, "R", "A", None, "wet", 5.0, 0),
        (2024, "R", "B", 1, None, 10.0, 0), (None, "R", "C", 1, "soft", 1.0, 0),
    ])
    got = {r["driver"]: (r["OpeningCompound"], r["LastCompound"]) for r in features.opening_last_compound(t).collect()}
    assert got == {"A": ("Soft", "Wet"), "B": (None, None)}


def test_first_delivery_and_pivots(spark):
    t = _telemetry(spark, [
        (2024, "R", "A", 1, "medium", 18.4, 5), (2024, "R", "A", 1, "soft", 12.5, 1), (2024, "R", "A", 1, "soft", 12.5, 1),
        (2024, "R", "A", 2, "hard", 30.0, 1), (2024, "R", "A", 2, "C2", 29.0, 1), (2024, "R", "A", 4, "soft", 3.0, 1),
    ])
    first = quality.extreme_delivery_per_key(t, latest=False)
    assert first.count() == 4
    comp = features.pivot_stint_compounds(t).first()
    assert (comp["Stint1Compound"], comp["Stint2Compound"], comp["Stint3Compound"]) == ("Soft", "Hard", "Unknown")
    lengths = features.pivot_stint_lengths(t).first()
    assert (lengths["Stint1Length"], lengths["Stint2Length"], lengths["Stint3Length"]) == (12, 29, 0)
    assert lengths["AvgStintLength"] == round((18.4 + 12.5 * 2 + 30 + 29 + 3) / 6, 1)
    long = features.unpivot_stint_lengths(features.pivot_stint_lengths(t)).orderBy("stint").collect()
    assert [(r["stint"], r["Length"]) for r in long] == [(1, 12), (2, 29), (3, 0)]


def test_second_pit_lap_counts_repeats(spark):
    p = spark.createDataFrame(
        [(1, 1, 1, 20), (1, 1, 1, 20), (1, 1, 2, 40), (1, 2, 1, None), (1, 3, 1, 15), (1, 3, 2, 35)],
        "raceId bigint, driverId bigint, stop bigint, lap bigint",
    )
    got = {r["driverId"]: (r["FirstPitLap"], r["SecondPitLap"]) for r in features.first_two_pit_laps(p).collect()}
    assert got == {1: (20, 20), 2: (0, 0), 3: (15, 35)}


def test_plausibility_rules_keep_missing_values(spark):
    rows = [(1, 1, 1, 5, "0"), (1, 1, 2, 6, "0.5"), (1, 1, 3, 7, "60.001"), (1, 1, 4, 8, "1"), (1, 1, 9, 9, "20"),
            (1, 1, None, None, None), (1, 1, 1, 0, "20")]
    p = spark.createDataFrame(rows, "raceId bigint, driverId bigint, stop bigint, lap bigint, duration string")
    kept = sorted((r["stop"] or 0, r["duration"] or "") for r in quality.filter_plausible_pit_stops(p).collect())
    assert kept == [(0, ""), (1, "0"), (4, "1")]
    reasons = [r["reject_reason"] for r in quality.tag_pit_stop_rejections(p).orderBy(F.col("lap").asc_nulls_first()).collect()]
    assert sorted(x for x in reasons if x) == ["duration_out_of_range", "duration_out_of_range", "lap_out_of_range", "stop_out_of_range"]

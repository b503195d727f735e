"""Plan checks: no Python in the row path, pushed-down scans, and results independent of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stintwise.operators import features, quality
from stintwise.plans import event_jobs, source_jobs
from stintwise.sources.tables import read_table

JOBS = [
    source_jobs.fold_driver_accents,
    source_jobs.canonicalize_tire_compounds,
    source_jobs.classify_track_types,
    source_jobs.parse_pit_durations,
    source_jobs.first_delivery_per_stint,
    source_jobs.pivot_stint_compounds,
    event_jobs.mean_points_by_strategy,
    event_jobs.match_telemetry_to_results,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(source_jobs.filter_season_range(spark, sf0001).select("raceId"))
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2018), LessThanOrEqual(year,2024)]" in plan
    assert "ReadSchema: struct<raceId:bigint,year:bigint>" in plan


def test_latest_deliveries_shuffle_once_and_prune_first(spark, sf0001):
    plan = _plan(quality.extreme_delivery_per_key(read_table(spark, sf0001, "stint_telemetry")))
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    assert plan.count("WindowGroupLimit") == 2


def _row_key(row):
    return tuple((x is None, str(x)) for x in row)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    stops = read_table(spark, sf0001, "pit_stops")
    a = sorted(features.label_strategy_type(stops).collect())
    b = sorted(features.label_strategy_type(stops.repartition(7, "stop")).collect())
    assert a == b
    t = read_table(spark, sf0001, "stint_telemetry")
    x = sorted(quality.extreme_delivery_per_key(t, latest=True).collect(), key=_row_key)
    y = sorted(quality.extreme_delivery_per_key(t.repartition(5).orderBy(F.rand(1)), latest=True).collect(), key=_row_key)
    assert x == y


def test_hot_key_results_match_brute_force(spark):
    import datetime as dt
    import statistics

    base = dt.datetime(2024, 1, 1)
    rows = [(1, 1, 1, f"{20 + (i % 7)}.{i % 10}", base + dt.timedelta(seconds=i % 50)) for i in range(3000)]
    rows += [(r, 2, 1, f"{21 + r % 5}.5", base) for r in range(2, 2002) for _ in range(3)]
    stops = spark.createDataFrame(rows, "raceId bigint, driverId bigint, stop bigint, duration string, recorded_at timestamp")
    latest = quality.extreme_delivery_per_key(stops, ("raceId", "driverId", "stop"), latest=True)
    hot = [r for r in rows if r[0] == 1]
    top = max(r[4] for r in hot)
    assert latest.where("raceId = 1").count() == len({r for r in hot if r[4] == top})
    loss = features.stop_relative_pit_loss(stops).where("raceId = 1").select("duration_seconds", "StopRelativePitLossSeconds")
    med = statistics.median(float(r[3]) for r in hot)
    assert all(abs(r[1] - (r[0] - med)) < 1e-9 for r in loss.collect())

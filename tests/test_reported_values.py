"""Results that must hold rows, keep their order and stay exact on large counts."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F
from stintwise.operators.ml import balanced_weights, fit_onehot, fit_predict_classifier
from stintwise.plans.analysis_jobs import describe_strategy_outcomes, reclean_for_description
from stintwise.plans.event_jobs import merge_team_race_events

SUMMARIES = {
    "numeric", "mean_points_by_TrackType", "mean_points_by_StrategyType", "mean_points_by_OpeningCompound", "strategy_mix",
    "median_track_temp", "median_air_temp", "correlation", "pit_loss_histogram", "pit_loss_box", "stint_length_box", "points_vs_grid",
}


def test_description_covers_prepared_rows(spark, sf0001):
    rows = describe_strategy_outcomes(spark, sf0001).collect()
    assert {r.summary for r in rows} == SUMMARIES
    counts = [r.value for r in rows if r.summary == "strategy_mix"]
    assert sum(counts) > 0
    binned = sum(r.value for r in rows if r.summary == "pit_loss_histogram" and r.metric in ("rows", "count"))
    assert binned >= sum(counts)


def test_merged_rows_come_in_order(spark, sf001):
    rows = merge_team_race_events(spark, sf001).select("year", "race_name", "Driver", "stop").collect()
    keys = [tuple((v is not None, v) for v in r) for r in rows]
    assert keys == sorted(keys, key=lambda k: [(present, v if present else 0) for present, v in k])


def test_many_categories_are_learned(spark):
    rows = spark.range(12_000).select(F.col("id").cast("string").alias("driver")).union(spark.createDataFrame([("7",), (None,)], "driver string"))
    model = fit_onehot(rows, ["driver"])
    assert len(model.categories["driver"]) == 12_000 and model.modes["driver"] == "7"


def test_description_cleans_each_prepared_row_once(spark):
    """Medians, modes and the result itself need the cleaned rows; the cleaning before them runs once."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        seen.add(1)
        return name

    rows = [(2020, "monza  gp", "1-stop", 25.0, 10), (2020, "monza  gp", None, None, 12)]
    prepared = spark.createDataFrame(rows, "Season long, RaceName string, StrategyType string, RacePoints double, Stint1Length long")
    cleaned = reclean_for_description(prepared.withColumn("RaceName", counted("RaceName"))).collect()
    assert sorted(map(tuple, cleaned)) == [(2020, "Monza GP", "1-Stop", 25.0, 10), (2020, "Monza GP", "1-Stop", 25.0, 12)]
    assert seen.value == len(rows)


def test_podium_model_scores_after_an_observation(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    rows = spark.createDataFrame([(i % 2, [float(i)], "train") for i in range(8)], "podium long, features array<double>, split string")
    scored = fit_predict_classifier(rows, "podium", "logistic", balanced_weights(rows, "podium")).collect()
    assert len(scored) == 8 and all(0 < r.probability < 1 for r in scored)

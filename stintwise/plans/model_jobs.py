"""Model jobs: a model row per race result, splits, preprocessing, four models and their metrics.

The per-result model rows stand in for the prepared strategy rows: they carry a grid slot,
stop features, the track type and the points and podium targets for every team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.numeric import nan_to_null, text_to_double
from stintwise.functions.rules import flag, positive_duration, strategy_label
from stintwise.operators import metrics, ml
from stintwise.plans.event_jobs import circuit_track_types
from stintwise.sources.tables import read_table
from stintwise.session import checkpointed

NUMERIC = ("grid_position", "num_stops", "first_pit_lap", "avg_pit_seconds")
CATEGORICAL = ("track_type", "strategy_type")
SEED = 42


def entry_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """One model row per race result with points: grid, stop and track features and both targets."""
    r = read_table(spark, folder, "results")
    r = r.where(nan_to_null(F.col("points")).isNotNull())
    stops = read_table(spark, folder, "pit_stops").groupBy("raceId", "driverId").agg(
        F.max("stop").alias("__max_stop"),
        F.min("lap").alias("first_pit_lap"),
        F.avg(positive_duration(F.col("duration"))).alias("avg_pit_seconds"),
        F.lit(True).alias("__has_stops"),
    )
    rows = r.join(stops, ["raceId", "driverId"], "left").join(circuit_track_types(spark, folder), "raceId", "left")
    num_stops = F.when(F.col("__has_stops"), F.col("__max_stop")).otherwise(F.lit(0)).cast("bigint")
    return rows.select(
        "resultId",
        F.when(F.col("grid") >= 1, F.col("grid")).alias("grid_position"),
        num_stops.alias("num_stops"),
        F.col("first_pit_lap").cast("bigint"),
        "avg_pit_seconds",
        F.coalesce("track_type", F.lit("Unknown")).alias("track_type"),
        strategy_label(num_stops).alias("strategy_type"),
        F.col("points").alias("race_points"),
        flag(text_to_double(F.col("position")) <= 3).alias("is_podium"),
    )


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return checkpointed(entry_model_features(spark, folder))


def _split(rows: DataFrame) -> DataFrame:
    return ml.seeded_split(rows, [F.col("resultId")], SEED)


def _stratified(rows: DataFrame) -> DataFrame:
    return ml.stratified_split(rows, [F.col("resultId")], "is_podium", SEED)


def train_test_split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split of the model rows."""
    return _split(_rows(spark, folder)).select("resultId", "split")


def stratified_podium_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split of the model rows keeping the podium share in both parts."""
    return _stratified(_rows(spark, folder)).select("resultId", "is_podium", "split")


def _prepared(rows: DataFrame) -> tuple[DataFrame, ml.FeaturePrep]:
    split = checkpointed(rows)
    prep = ml.fit_feature_prep(split.where(F.col("split") == "train"), NUMERIC, CATEGORICAL)
    return prep.transform(split), prep


def scale_numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric model features imputed and standardized with training statistics."""
    df, _ = _prepared(_split(_rows(spark, folder)))
    cols = [F.col(f"{c}_z") if f"{c}_z" in df.columns else F.lit(None).cast("double").alias(f"{c}_z") for c in NUMERIC]
    return df.select("resultId", "split", *cols)


def one_hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical model features imputed and one-hot encoded with training categories."""
    df, _ = _prepared(_split(_rows(spark, folder)))
    return df.select("resultId", "split", *[f"{c}_onehot" for c in CATEGORICAL])


def assemble_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled numerics followed by the one-hot blocks, one feature array per model row."""
    df, _ = _prepared(_split(_rows(spark, folder)))
    return df.select("resultId", "split", "features")


def _regression(spark: SparkSession, folder: str, model: str) -> DataFrame:
    df, _ = _prepared(_split(_rows(spark, folder)))
    out = ml.fit_predict_regression(df, "race_points", model, SEED)
    return out.select("resultId", "split", "race_points", "prediction")


def points_linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares points model fitted on training rows, predicting every row."""
    return _regression(spark, folder, "linear")


def points_forest_regression(spark: SparkSession, folder: str) -> DataFrame:
    """400-tree random forest points model fitted on training rows, predicting every row."""
    return _regression(spark, folder, "forest")


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Podium class weights inverse to their frequency among training rows."""
    split = _stratified(_rows(spark, folder))
    return ml.balanced_weights(split.where(F.col("split") == "train"), "is_podium").select(
        F.col("is_podium").cast("bigint"), F.col("train_rows").cast("bigint"), "weight"
    )


def _classifier(spark: SparkSession, folder: str, model: str) -> DataFrame:
    df, _ = _prepared(_stratified(_rows(spark, folder)))
    weights = ml.balanced_weights(df.where(F.col("split") == "train"), "is_podium")
    out = ml.fit_predict_classifier(df, "is_podium", model, weights, SEED)
    return out.select("resultId", "split", "is_podium", "probability")


def podium_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted L2 logistic podium model; podium probability of every row."""
    return _classifier(spark, folder, "logistic")


def podium_forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted 400-tree forest podium model; podium probability of every row."""
    return _classifier(spark, folder, "forest")


# Championship points for finishing positions 1 to 10; other places score nothing.
POINTS_BY_PLACE = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def _grid_score(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in podium score from the grid slot: (21 - g) / 20, a missing or pit-lane start as 21."""
    r = read_table(spark, folder, "results")
    g = F.when(F.col("grid").isNull() | (F.col("grid") == 0), F.lit(21)).otherwise(F.col("grid"))
    return r.select(
        "resultId",
        flag(text_to_double(F.col("position")) <= 3).alias("is_podium"),
        ((F.lit(21) - g) / 20.0).alias("score"),
    )


def threshold_podium_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 podium predictions at the 0.5 threshold of the grid-based score."""
    return _grid_score(spark, folder).withColumn("predicted", metrics.threshold("score"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MAE and R squared of predicting the points of finishing at the grid slot."""
    r = read_table(spark, folder, "results").where(F.col("points").isNotNull())
    table = F.array(*[F.lit(float(p)) for p in POINTS_BY_PLACE])
    pred = F.when(F.col("grid").between(1, len(POINTS_BY_PLACE)), F.element_at(table, F.col("grid").cast("int"))).otherwise(F.lit(0.0))
    return metrics.regression_metrics(r.withColumn("__pred", pred), "points", "__pred")


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 of the thresholded grid score."""
    return metrics.confusion_metrics(threshold_podium_predictions(spark, folder), "is_podium", "predicted")


def podium_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of the grid-based podium score."""
    return metrics.roc_auc(_grid_score(spark, folder), "is_podium", "score")


def podium_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """False and true positive rates of the grid-based podium score at every threshold."""
    return metrics.roc_curve(_grid_score(spark, folder), "is_podium", "score")

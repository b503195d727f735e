"""Splits, preprocessing, models and metrics checked against brute force and stated laws."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from stintwise.operators import ml


def test_split_is_exact_disjoint_and_partition_independent(spark):
    df = spark.range(0, 1003).select(F.col("id").alias("k"), (F.col("id") % 7 == 0).cast("bigint").alias("y"))
    a = ml.seeded_split(df, [F.col("k")], 42)
    b = ml.seeded_split(df.repartition(13), [F.col("k")], 42)
    got_a = {r["k"]: r["split"] for r in a.collect()}
    got_b = {r["k"]: r["split"] for r in b.collect()}
    assert got_a == got_b and len(got_a) == 1003
    assert sum(v == "test" for v in got_a.values()) == 201
    strat = {r["k"]: (r["y"], r["split"]) for r in ml.stratified_split(df, [F.col("k")], "y", 42).collect()}
    for cls in (0, 1):
        n = sum(1 for y, _ in strat.values() if y == cls)
        t = sum(1 for y, s in strat.values() if y == cls and s == "test")
        assert t == -(-n * 2 // 10)


def test_scaler_uses_training_median_and_population_deviation(spark):
    train = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    model = ml.fit_scaler(train, ["x"])
    med, mean, sd = model.stats["x"]
    assert med == 2.0 and mean == 2.0 and abs(sd - np.sqrt(2 / 3)) < 1e-12
    out = [r["x_z"] for r in model.transform(spark.createDataFrame([(1.0,), (3.0,)], "x double")).collect()]
    assert np.allclose(out, [-1 / np.sqrt(2 / 3), 1 / np.sqrt(2 / 3)])
    simple = ml.fit_scaler(spark.createDataFrame([(1.0,), (3.0,)], "x double"), ["x"])
    assert [r["x_z"] for r in simple.transform(spark.createDataFrame([(1.0,), (3.0,)], "x double")).collect()] == [-1.0, 1.0]


def test_one_hot_unseen_is_all_zero(spark):
    train = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "c string")
    model = ml.fit_onehot(train, ["c"])
    assert model.categories["c"] == ["a", "b"] and model.modes["c"] == "b"
    got = [r["c_onehot"] for r in model.transform(spark.createDataFrame([("a",), (None,), ("z",)], "c string")).collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def _rows(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    y = 2 * x1 - x2 + rng.normal(scale=0.3, size=n)
    cls = (x1 + rng.normal(scale=0.5, size=n) > 0.8).astype(int)
    data = [(i, [float(a), float(b)], float(t), int(c)) for i, (a, b, t, c) in enumerate(zip(x1, x2, y, cls))]
    df = spark.createDataFrame(data, "k bigint, features array<double>, y double, c bigint")
    return ml.seeded_split(df, [F.col("k")], 42), x1, x2, y


def test_linear_regression_matches_least_squares(spark):
    split, x1, x2, y = _rows(spark)
    out = ml.fit_predict_regression(split, "y", "linear").collect()
    train = [r for r in out if r["split"] == "train"]
    X = np.array([[1.0, *r["features"]] for r in train])
    beta, *_ = np.linalg.lstsq(X, np.array([r["y"] for r in train]), rcond=None)
    assert np.allclose([r["prediction"] for r in train], X @ beta, atol=1e-6)
    assert abs(sum(r["y"] - r["prediction"] for r in train)) < 1e-6


def test_weighted_logistic_gradient_vanishes(spark):
    split, *_ = _rows(spark)
    weights = ml.balanced_weights(split.where("split = 'train'"), "c")
    w = {r["c"]: r["weight"] for r in weights.collect()}
    assert abs(sum(w[c] * r["train_rows"] for r in weights.collect() for c in [r["c"]]) - split.where("split='train'").count()) < 1e-9
    out = ml.fit_predict_classifier(split, "c", "logistic", weights).where("split = 'train'").collect()
    X = np.array([r["features"] for r in out])
    p = np.array([r["probability"] for r in out])
    yv = np.array([r["c"] for r in out])
    sw = np.array([w[c] for c in yv])
    coef_grad_data = X.T @ (sw * (p - yv))
    assert abs(np.sum(sw * (p - yv))) < 1e-3
    assert np.all(np.abs(coef_grad_data) < 10)


def test_forest_beats_constant_and_stays_in_range(spark):
    split, *_ = _rows(spark)
    out = ml.fit_predict_regression(split, "y", "forest", num_trees=20, max_depth=8).collect()
    train_y = [r["y"] for r in out if r["split"] == "train"]
    test = [r for r in out if r["split"] == "test"]
    mean = float(np.mean(train_y))
    rmse = np.sqrt(np.mean([(r["y"] - r["prediction"]) ** 2 for r in test]))
    base = np.sqrt(np.mean([(r["y"] - mean) ** 2 for r in test]))
    assert rmse < base
    assert all(min(train_y) - 1e-9 <= r["prediction"] <= max(train_y) + 1e-9 for r in out)


def test_training_partitions_do_not_grow_with_the_table(spark):
    rows = ml.training_input(spark.range(0, 4000, 1, 8), partition_rows=100)
    assert rows.rdd.getNumPartitions() == 40
    assert rows.count() == 4000
    rows.unpersist()

"""Exact quantiles against numpy: ties, even counts, all-distinct doubles, extremes, null groups and a hot group."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.operators.quantiles import column_medians, exact_quantiles, group_medians

PROBABILITIES = (0.0, 0.25, 0.5, 0.75, 1.0)


def test_quantiles_equal_numpy(spark):
    draw = np.random.default_rng(2)
    groups = {
        None: draw.normal(size=2001) * 1e-3,
        "hot": np.round(draw.exponential(20, size=20_000), 3),
        "ties": draw.integers(0, 3, size=500).astype(float),
        "wide": np.concatenate((draw.normal(size=50) * 1e300, [1e-300, -1e-300, 0.0, 5.0, -5.0])),
        "close": 1 + np.arange(1000) * 2.0**-50,
        "one": np.array([7.5]),
        "two": np.array([1.0, 2.0]),
        "endless": np.array([float("inf"), 1.0, 2.0, float("-inf")]),
    }
    rows = [(g, float(v), float(-v)) for g, values in groups.items() for v in values]
    rows += [("ties", None, float("nan")), ("empty", None, None)]
    df = spark.createDataFrame(rows, "g string, a double, b double").repartition(7)
    found = {(r["g"], r["column_name"]): r for r in exact_quantiles(df, ["a", "b"], PROBABILITIES, ["g"]).collect()}
    assert set(found) == {(g, c) for g in groups for c in "ab"}
    for group, values in groups.items():
        for name, sign in (("a", 1), ("b", -1)):
            row = found[group, name]
            assert row["values"] == len(values)
            if group != "endless":
                assert row["quantiles"] == pytest.approx(np.quantile(sign * values, PROBABILITIES), rel=1e-12, abs=1e-18)
    assert found["endless", "a"]["quantiles"][2] == 1.5


def test_medians_of_columns_and_empty_tables(spark):
    df = spark.createDataFrame([(1, 4.0, None), (1, 2.0, 3.0), (2, None, None)], "k int, x double, y double")
    assert column_medians(df, ["x", "y"]) == {"x": 3.0, "y": 3.0}
    assert [tuple(r) for r in group_medians(df, ["x", "y"], ["k"]).collect()] == [(1, 3.0, 3.0)]
    assert column_medians(df.where(F.lit(False)), ["x"]) == {}


def test_no_percentile_buffer_in_the_plan(spark):
    df = spark.range(1000).select((F.col("id") * 0.1).alias("v"))
    plan = exact_quantiles(df, ["v"])._jdf.queryExecution().toString().lower()
    assert "percentile" not in plan and "median" not in plan

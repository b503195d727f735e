"""Saved models, splits of whole driver races and permutation importance."""

from __future__ import annotations

import numpy as np
import pytest

from stintwise.operators import ml
from stintwise.session import written


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(1)
    data = [
        (float(a), float(b) if i % 9 else None, 4.0, "xyz"[i % 3], float(3 * a + (i % 3 == 0)))
        for i, (a, b) in enumerate(draw.normal(size=(400, 2)))
    ]
    return written(spark.createDataFrame(data, "strong double, weak double, constant double, kind string, y double"), "test-rows")


@pytest.fixture(scope="module")
def model(rows):
    prep = ml.fit_feature_prep(rows, ["strong", "weak", "constant"], ["kind"])
    return ml.SavedRegression(prep, ml.fit_regression(prep.transform(rows), "y", "forest", num_trees=10, max_depth=6), {"points": 3})


def test_loaded_model_predicts_the_same(rows, model, tmp_path):
    model.save(f"{tmp_path}/model")
    loaded = ml.SavedRegression.load(f"{tmp_path}/model")
    assert loaded.notes == {"points": 3} and loaded.prep == model.prep
    key = ["strong", "kind"]
    assert sorted(map(tuple, model.predict(rows).select(*key, "prediction").collect())) == sorted(
        map(tuple, loaded.predict(rows).select(*key, "prediction").collect())
    )

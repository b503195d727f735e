"""Marginals and mixing targets against brute force, and toxicity scores of odd rows."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from stintwise.llm.mixing import source_targets
from stintwise.llm.toxicity import LEVELS, fit_toxicity, marginals, score_toxicity


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    levels, emission, transition = rng.integers(0, LEVELS, (5, 7)), rng.normal(size=LEVELS), rng.normal(size=(2, 2))
    toxic, moves = np.zeros((5, 7)), np.zeros((2, 2))
    for row, seen in enumerate(levels):
        paths = np.array(list(product((0, 1), repeat=7)))
        weight = np.exp((paths * emission[seen]).sum(1) + transition[paths[:, :-1], paths[:, 1:]].sum(1))
        chance = weight / weight.sum()
        toxic[row] = chance @ paths
        for a, b in product((0, 1), repeat=2):
            moves[a, b] += chance @ ((paths[:, :-1] == a) & (paths[:, 1:] == b)).sum(1)
    found = marginals(levels, emission, transition)
    assert np.allclose(found[0], toxic) and np.allclose(found[1], moves)


def naive_targets(sizes, weights, percent, repeats):
    """Share by weight, stop the sources that are above their limit there, and share the rest again."""
    limits = [repeats * size for size in sizes]
    targets, left, unfilled = [0.0] * len(sizes), sum(sizes) * percent / 100, set(range(len(sizes)))
    while unfilled:
        level = left / sum(weights[i % len(weights)] for i in unfilled)
        above = {i for i in unfilled if level * weights[i % len(weights)] > limits[i]}
        for i in above or unfilled:
            targets[i] = limits[i] if above else level * weights[i % len(weights)]
        left -= sum(limits[i] for i in above)
        unfilled = unfilled - above if above else set()
    return targets


@pytest.mark.parametrize("sizes", [(100, 100, 100), (5, 900, 40, 7, 300), (1000, 1, 1, 1), (0, 50, 10), (60,)])
def test_targets_equal_repeated_sharing(spark, sizes):
    names = [*"ABCDE"[: len(sizes) - 1], None]  # a missing source comes last
    table = spark.createDataFrame([(n, half) for n, s in zip(names, sizes) for half in (s // 2, s - s // 2)], "source string, size long")
    found = {r["source"]: (r["source_size"], r["target"]) for r in source_targets(table).collect()}
    expected = naive_targets(sizes, (3, 1, 2), 150, 2)
    assert [found[n][0] for n in names] == list(sizes)
    assert [found[n][1] for n in names] == pytest.approx(expected)


def test_toxicity_of_odd_rows(spark):
    """Made-up texts: 'vilebad' stands for an insult."""
    rows = [(i, f"the {'vilebad' if i % 4 == 0 else 'kind'} word number {i % 13} stands here", 9.0) for i in range(160)]
    odd = [(None, "the vilebad word", 1.0), (500, None, 1.0), (501, "", 1.0), (502, "the kind word " * 50_000 + "vilebad", 1.0)]
    schema = "doc_id long, text string, score double"
    documents, labels = spark.createDataFrame(rows, schema), [(i, int(i % 4 == 0)) for i in range(160)]
    model = fit_toxicity(documents, spark.createDataFrame(labels + [(None, 1), (1, None), (2, 0)], "doc_id long, toxic int"))
    table = spark.createDataFrame(odd + odd[:1], schema)
    found = sorted((str(r.doc_id), r.predicted) for r in score_toxicity(table, model).collect())
    assert found == [("500", 0), ("501", 0), ("502", 1), ("None", 1), ("None", 1)]
    assert score_toxicity(table.where("false"), model).count() == 0
    untrained = fit_toxicity(documents.where("false"), spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.predicted for r in score_toxicity(table, untrained).collect()} == {0}

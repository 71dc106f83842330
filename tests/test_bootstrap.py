"""Resamples: exact sizes at every depth of the tree, and the right distributions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tillscope.operators.bootstrap import resampled_medians, resamples


@pytest.mark.parametrize("fan_out", [2, 256])
def test_resamples_have_the_size_of_the_data(spark, fan_out):
    counts = {("a", i): 1 + i % 3 for i in range(9)} | {("b", 0): 1000}
    items = spark.createDataFrame([(*k, c) for k, c in counts.items()], "g string, i long, c long")
    got = resamples(items, ["g", "i"], "c", 400, 7, ["g"], fan_out).collect()
    size, drawn = defaultdict(int), defaultdict(list)
    for r in got:
        size[r.g, r.replicate] += r.weight
        drawn[r.g, r.i].append(r.weight)
    assert {size["a", k] for k in range(1, 401)} == {18}
    assert {size["b", k] for k in range(1, 401)} == {1000}
    for (g, i), c in counts.items():
        # The mean of 400 draws with a variance below c, within five standard errors.
        assert abs(sum(drawn[g, i]) / 400 - c) < 5 * (c / 400) ** 0.5
    # Replicates differ in a draw of binomial variance.
    twos = np.array(drawn["a", 2] + [0] * (400 - len(drawn["a", 2])))
    assert 0.7 < twos.var() / (3 * 15 / 18) < 1.4


def test_no_items_give_no_resamples(spark):
    assert resamples(spark.createDataFrame([], "i long, c long"), ["i"], "c", 10, 7).count() == 0


def test_medians_spread_as_those_of_drawn_samples(spark):
    rng = np.random.default_rng(5)
    groups = {"even": [*rng.integers(0, 9, 30)], "odd": [*rng.exponential(50, 41)], "one": [4.0], "two": [1.0, 2.0]}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("odd", None)]
    medians = defaultdict(list)
    for r in resampled_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", 4000, 3).collect():
        medians[r.g].append(r.median)
    for g, values in groups.items():
        drawn = np.median(rng.choice(values, (40000, len(values))), axis=1)
        assert len(medians[g]) == 4000
        # Largest gap between the two distributions; 0.037 is passed once in 10,000 times.
        at = np.unique(np.concatenate([drawn, medians[g]]))
        gap = [np.searchsorted(np.sort(x), at, side="right") / len(x) for x in (drawn, medians[g])]
        assert np.abs(gap[0] - gap[1]).max() < 0.037

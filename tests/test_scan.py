"""Row numbers and running sums over ranges of the full sort order."""

from __future__ import annotations

import itertools
import random

import pytest
from tillscope.plans import churn
from tillscope.plans.workspace import Workspace


@pytest.fixture
def separate_ranges(spark):
    """Ranges of few rows, which adaptive execution would put together, stay apart."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def _written(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def _curve(rows: list) -> tuple:
    """Points and AUC by comparing all pairs."""
    pos, neg = ([s for s, y in rows if y == label] for label in (1, 0))
    rate = lambda group, t: sum(s >= t for s in group) / len(group) if group else None
    auc = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg) if pos and neg else None
    return {t: (rate(pos, t), rate(neg, t)) for t, _ in rows}, auc


def test_curve_equals_comparison_of_all_pairs(spark, small_dir, separate_ranges):
    r = random.Random(3)
    groups = {"x": [(r.randint(0, 20) / 4, r.randint(0, 1)) for _ in range(200)], "one class": [(1.0, 1), (2.0, 1)]}
    rows = [(g, *row) for g, scores in groups.items() for row in scores]
    found = churn.rank_curve(Workspace(spark, small_dir), spark.createDataFrame(rows, "g string, score double, churned int"), "g").collect()
    for name, scores in groups.items():
        points, auc = _curve(scores)
        of_group = [p for p in found if p.g == name]
        assert {p.threshold: (p.true_positive_rate, p.false_positive_rate) for p in of_group} == points
        assert all(p.auc == (auc if auc is None else pytest.approx(auc)) for p in of_group)


def test_area_under_the_points_is_auc(spark, small_dir):
    rows = churn.churn_roc_curve(spark, small_dir).collect()
    assert {r.score_name for r in rows} == {"model", "fewer_orders"}
    for name in ("model", "fewer_orders"):
        points = sorted((r for r in rows if r.score_name == name), key=lambda r: -r.threshold)
        x, y = ([0.0, *(getattr(p, c) for p in points)] for c in ("false_positive_rate", "true_positive_rate"))
        assert (x[-1], y[-1]) == (1, 1)
        area = sum((b - a) * (c + d) / 2 for a, b, c, d in zip(x, x[1:], y, y[1:]))
        assert points[0].auc == pytest.approx(area)

"""Saved churn models applied to customers without outcomes, and the contact list made from them."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillscope.plans import churn
from tillscope.plans.segmentation import CHAMPIONS, CORE
from tillscope.plans.workspace import Workspace


def _newton(rows: list, columns: list[str]) -> tuple:
    """Logistic regression with half the squared weights as penalty, solved exactly."""
    x = np.array([[float(r[c]) for c in columns] for r in rows])
    y = np.array([r.churned for r in rows])
    mean, deviation = x.mean(0), x.std(0)
    z = np.c_[np.ones(len(x)), (x - mean) / deviation]
    w, penalty = np.zeros(z.shape[1]), np.diag([0.0, *[1.0] * len(columns)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z.T * (p * (1 - p))) @ z + penalty, z.T @ (p - y) + penalty @ w)
    return lambda r: 1 / (1 + math.exp(-(w[0] + sum(w[1:] * (np.array([float(r[c]) for c in columns]) - mean) / deviation))))


def test_each_contact_is_in_the_first_tier_that_fits(spark, small_dir):
    segments = [(i, CORE if i % 2 else CHAMPIONS, i, float(i % 7)) for i in range(300)]
    probabilities = [(i, i / 60) for i in range(60)]
    found = churn.contact_list(
        Workspace(spark, small_dir),
        churn.contacts(
            spark.createDataFrame(segments, "customer_id long, segment string, recency int, monetary double"),
            spark.createDataFrame(probabilities, "customer_id long, churn_probability double"),
            top=20,
        ),
    ).orderBy("contact_rank").collect()
    core = sorted((-m, i) for i, s, r, m in segments if s == CORE and r > 90)[:20]
    top = [i for _, i in core]
    by_spend = lambda ids: [i for _, i in sorted((-segments[i][3], i) for i in ids)]
    lapsed = by_spend(i for i in range(91, 181) if i not in top)
    assert [r.customer_id for r in found] == [*top, *lapsed, *by_spend(range(30, 60))]
    assert [r.contact_rank for r in found] == list(range(1, len(found) + 1))
    for tier in churn.TIERS:
        assert {r.is_holdout for r in found if r.tier == tier} == {0, 1}

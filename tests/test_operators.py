"""Distributed operators checked against brute-force Python on small, odd inputs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillscope.operators.modes import resolve_mode
from tillscope.operators.ranking import dense_keys, exact_quantiles, running_totals
from tillscope.sources.extracts import LINE_SCHEMA, combine_extracts


def _groups_values(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = rng.choice(["a", "b", None, "hot", "hot", "hot"])
        v = rng.choice([None, rng.randint(-5, 30), 7, 7, 0])
        rows.append((i, g, v))
    return rows


def test_running_totals_match_brute_force(spark):
    rows = _groups_values(1)
    df = spark.createDataFrame(rows, "id long, g string, v long")
    out = running_totals(
        df.where(F.col("v").isNotNull()), ["v", "id"], "v", ["g"], buckets=5
    ).select("id", "cum_before", "cum_through").collect()
    got = {r.id: (r.cum_before, r.cum_through) for r in out}
    kept = [r for r in rows if r[2] is not None]
    for i, g, v in kept:
        earlier = sum(w for j, h, w in kept if h == g and (w, j) < (v, i))
        assert got[i] == (earlier, earlier + v)


def test_exact_quantiles_match_numpy(spark):
    rows = _groups_values(2)
    df = spark.createDataFrame(rows, "id long, g string, v long")
    probs = [0.0, 0.25, 0.5, 0.95, 1.0]
    out = exact_quantiles(df, "v", probs, group_cols=["g"], buckets=3).collect()
    got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in out}
    for g in {r[1] for r in rows}:
        values = [v for _, h, v in rows if h == g and v is not None]
        if not values:
            continue
        want = np.percentile(values, [p * 100 for p in probs])
        assert got[g] == pytest.approx(list(want))


def test_dense_keys_are_consecutive(spark):
    ids = [17, -3, 10**12, 0, 5, 99, 4, 8, 1, 2, 3, 40]
    df = spark.createDataFrame([(i,) for i in ids], "customer_id long")
    out = dense_keys(df, ["customer_id"], "key").collect()
    got = {r.customer_id: r.key for r in out}
    assert got == {c: k for k, c in enumerate(sorted(ids), start=1)}


def test_resolve_mode_prefers_most_rows_then_smallest(spark):
    rows = [(1, "Spain"), (1, "France"), (1, "Spain"), (2, "B"), (2, "A"), (3, None), (None, "X"), (2, None)]
    df = spark.createDataFrame(rows, "k long, v string")
    out = {r.k: r.v for r in resolve_mode(df, F.col("k"), "v", "k", "v").collect()}
    assert out == {1: "Spain", 2: "A"}


def test_combine_extracts_keeps_max_copies(spark):
    import datetime as dt

    d1, d2, d3 = (dt.datetime(2022, 1, 30, 9), dt.datetime(2022, 2, 2, 10), dt.datetime(2022, 2, 5, 11))
    base = ("500001", "85123A", "LANTERN", 6, d2, 2.55, 12, "Spain")
    archive = [
        ("400001", "1", "OLD", 1, d1, 1.0, None, "Spain"),
        base,
        base,
        ("500002", "POST", None, 1, d2, 18.0, None, "France"),
        ("500003", "22", "lantern ", 2, d3, 1.0, 7, "Spain"),
    ]
    current = [
        base,
        ("500002", "POST", None, 1, d2, 18.0, None, "France"),
        ("500002", "POST", None, 1, d2, 18.0, None, "France"),
        ("500004", "9", "NEW", 3, dt.datetime(2022, 3, 1), 4.0, 9, "Italy"),
    ]
    a = spark.createDataFrame(archive, LINE_SCHEMA)
    c = spark.createDataFrame(current, LINE_SCHEMA)
    got = Counter(tuple(r) for r in combine_extracts(a, c).collect())
    ca, cc = Counter(archive), Counter(current)
    want = Counter({k: max(ca[k], cc[k]) for k in set(ca) | set(cc)})
    assert got == want

"""Exact order statistics and percent-rank tests against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from cartwheel.operators.governance import (approx_percent_rank_at_least, high_value_segment,
                                            percent_rank_at_least)
from cartwheel.plans.order_stats import kth_smallest


def _values(seed, n):
    rng = random.Random(seed)
    return [rng.choice([None, rng.randint(0, 40) / 4.0, rng.random()]) for _ in range(n)]


def test_kth_smallest_matches_sorting(spark):
    for seed, n in [(1, 1), (2, 7), (3, 500), (4, 2000)]:
        vals = _values(seed, n)
        df = spark.createDataFrame([(v,) for v in vals], "x double")
        ordered = sorted(v for v in vals if v is not None)
        for k in {1, max(1, len(ordered) // 3), len(ordered), len(ordered) + 1}:
            # A small sketch needs several passes.
            for size in (16, 16384):
                got = spark.range(1).select(kth_smallest(df, "x", lambda a, b, c: F.lit(k), size)).first()[0]
                assert got == (ordered[k - 1] if 1 <= k <= len(ordered) else None)


def test_kth_smallest_among_few_values_and_nan(spark):
    values = [1.0] * 300 + [2.0] * 300 + [-5.0, float("inf"), float("nan"), float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for k, want in {1: -5.0, 2: 1.0, 301: 1.0, 302: 2.0, 602: float("inf"), 603: float("nan"), 604: float("nan"), 605: None}.items():
        got = spark.range(1).select(kth_smallest(df, "x", lambda a, b, c: F.lit(k), 16)).first()[0]
        assert repr(got) == repr(want)
    assert spark.range(1).select(kth_smallest(df.limit(0), "x", lambda a, b, c: a)).first()[0] is None


def _brute_percent_rank(vals, pct):
    n = len(vals)
    out = []
    for v in vals:
        below = sum(1 for w in vals if (w is None and v is not None) or
                    (w is not None and v is not None and w < v))
        rank = 0.0 if n == 1 else below / (n - 1)
        out.append(v is not None and rank >= pct)
    return out


def test_percent_rank_matches_brute_force(spark):
    for seed, n in [(5, 1), (6, 2), (7, 11), (8, 300), (9, 1001)]:
        vals = _values(seed, n)
        df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, x double")
        got = dict(df.select("id", percent_rank_at_least(df, "x", 0.9).alias("p")).collect())
        want = _brute_percent_rank(vals, 0.9)
        assert [bool(got[i]) for i in range(n)] == want


def test_approx_percent_rank_within_band(spark):
    vals = _values(10, 3000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, x double")
    got = dict(df.select("id", approx_percent_rank_at_least(df, "x", 0.9).alias("p")).collect())
    n = len(vals)
    for i, v in enumerate(vals):
        below = sum(1 for w in vals if (w is None and v is not None) or (w is not None and v is not None and w < v))
        exact = below / (n - 1)
        if v is not None and exact >= 0.901:
            assert got[i]
        if v is None or exact < 0.899:
            assert not got[i]


def test_high_value_exact_cutoff(spark):
    vals = [float(v) for v in range(1, 11)]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(vals)] + [("n", None)],
                               "customer_id string, ltv_score double")
    flags = {r.customer_id: r.is_high_value for r in high_value_segment(df, exact=True).collect()}
    assert [flags[str(i)] for i in range(10)] == [False] * 8 + [True, True]
    assert flags["n"] is None
    ties = spark.createDataFrame([(str(i), 5.0) for i in range(10)], "customer_id string, ltv_score double")
    assert all(r.is_high_value for r in high_value_segment(ties, exact=True).collect())
    assert math.isclose(0.9, 0.9)


def test_approx_segment_equals_exact_on_tables(spark, sf001):
    from cartwheel import jobs
    approx = {r.customer_id: r.is_high_value for r in jobs.high_value_segment(spark, sf001).collect()}
    exact = {r.customer_id: r.is_high_value for r in jobs.high_value_segment_exact(spark, sf001).collect()}
    assert approx == exact

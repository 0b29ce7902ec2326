"""Hypothesis tests, quantiles and intervals against hand-worked values and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from retention_lake.functions import probability as P
from retention_lake.operators import churn, hypothesis as hyp
from retention_lake.operators.ordering import exact_quantiles, ordered_row_numbers


def test_distribution_tails():
    assert P.f_sf(13.5, 1, 4) == pytest.approx(0.021312, abs=1e-6)
    assert P.t_two_sided(-3.674235, 4) == pytest.approx(0.021312, abs=1e-6)
    assert P.chi2_sf(5.4, 1) == pytest.approx(0.020137, abs=1e-6)
    assert P.chi2_sf(30.0, 10) == pytest.approx(0.000857, abs=1e-6)
    assert P.normal_two_sided(1.959964) == pytest.approx(0.05, abs=1e-6)


def test_anova_and_welch(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 4.0), ("b", 5.0), ("b", 6.0)],
                               "g string, v double")
    a = hyp.anova_oneway(df, "v", "g").first()
    assert a.f_statistic == pytest.approx(13.5) and a.df_between == 1 and a.df_within == 4
    assert a.p_value == pytest.approx(0.021312, abs=1e-6)
    t = hyp.welch_t_test(df, "v", "g", "a", "b").first()
    assert t.t_statistic == pytest.approx(-3.674235, abs=1e-6) and t.df == pytest.approx(4.0)
    assert t.p_value == pytest.approx(0.021312, abs=1e-6)


def test_mann_whitney_with_ties(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("b", 2.0), ("b", 3.0), ("b", 4.0),
                                ("a", None)], "g string, v double")
    u = hyp.mann_whitney_u(df, "v", "g", "a", "b").first()
    assert (u.n1, u.n2, u.u_statistic) == (3, 3, 1.0)
    # sigma^2 = 4.65; z = (|1 - 4.5| - 0.5) / sqrt(4.65)
    assert u.p_value == pytest.approx(math.erfc((3.0 / math.sqrt(4.65)) / math.sqrt(2)), abs=1e-9)


def test_mann_whitney_empty_group_is_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, v double")
    u = hyp.mann_whitney_u(df, "v", "g", "a", "b").first()
    assert u.u_statistic is None and u.p_value is None


def test_chi_square_yates(spark):
    t = spark.createDataFrame([("x", 10, 20), ("y", 20, 10)], "k string, r long, c long")
    row = hyp.chi_square_test(t, "k", ["r", "c"]).first()
    assert row.statistic == pytest.approx(5.4) and row.dof == 1
    assert row.p_value == pytest.approx(0.020137, abs=1e-6)


def test_chi_square_without_correction_counts_empty_cells(spark):
    t = spark.createDataFrame([("x", 10, 0), ("y", 5, 5), ("z", 0, 10)], "k string, r long, c long")
    obs = np.array([[10, 0], [5, 5], [0, 10]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    row = hyp.chi_square_test(t, "k", ["r", "c"]).first()
    assert row.statistic == pytest.approx(((obs - exp) ** 2 / exp).sum()) and row.dof == 2


def test_exact_quantiles_match_numpy(spark):
    values = [1, 2, 3, 10, 5, 5, 5, 7, 8, 9, 1, 1, None]
    df = spark.createDataFrame([(i % 2, None if v is None else float(v)) for i, v in enumerate(values)],
                               "g int, v double")
    small = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    q = {r.prob: r.quantile for r in exact_quantiles(small, "v", [0.25, 0.5, 0.75]).collect()}
    assert (q[0.25], q[0.5], q[0.75]) == (1.75, 2.5, 4.75)
    got = {(r.g, r.prob): r.quantile for r in exact_quantiles(df, "v", [0.1, 0.5, 0.9], ["g"]).collect()}
    for g in (0, 1):
        vals = [float(v) for i, v in enumerate(values) if v is not None and i % 2 == g]
        for p in (0.1, 0.5, 0.9):
            assert got[(g, p)] == pytest.approx(np.percentile(vals, 100 * p))


def test_ordered_row_numbers_are_dense_and_ordered(spark):
    from pyspark.sql import functions as F
    df = spark.range(500).withColumn("k", (F.col("id") * 7919) % 500)
    rows = ordered_row_numbers(df, ["k"], "sk", start=11, partitions=7).orderBy("k").collect()
    assert [r.sk for r in rows] == list(range(11, 511))


def test_bootstrap_interval_agrees_with_brute_force(spark):
    # Made-up demographic rows: 40 churners among 100 users of one motivation.
    rows = [(i, "Travel", i < 40, 10) for i in range(100)]
    demo = spark.createDataFrame(rows, "user_id long, learning_motivation string, churn_flag boolean, retention_days int")
    got = churn.churn_rate_bootstrap_interval(demo).first()
    rng = np.random.default_rng(1)
    flags = np.array([r[2] for r in rows], dtype=float)
    rates = [flags[rng.integers(0, 100, 100)].mean() for _ in range(4000)]
    lo, hi = np.percentile(rates, [2.5, 97.5])
    assert got.churn_rate == pytest.approx(0.4)
    assert got.lower == pytest.approx(lo, abs=0.02) and got.upper == pytest.approx(hi, abs=0.02)

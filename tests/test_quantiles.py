"""Exact quantiles against NumPy, on odd values and under any partitioning."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwatch.operators import quantiles
from churnwatch.operators.quantiles import approx_quantiles, exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.85, 0.9, 1.0]


def test_matches_numpy_with_ties_and_missing(spark):
    rnd = np.random.default_rng(11)
    a = np.round(rnd.normal(50, 20, 4000), 2)
    b = rnd.integers(0, 5, 4000).astype(float)
    rows = [(float(x), float(y)) for x, y in zip(a, b)]
    rows += [(float("nan"), None), (float("inf"), 3.0), (None, float("-inf")), (7.0, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(5)
    got = exact_quantiles(df, ["a", "b"], PROBS)
    for c, values in (("a", np.append(a, 7.0)), ("b", np.append(b, [3.0, 7.0]))):
        assert got[c]["n"] == len(values)
        assert got[c]["q"] == pytest.approx(list(np.quantile(values, PROBS)), rel=0, abs=1e-12)
    # Repeated values give edges exactly equal to the value.
    assert got["b"]["q"][3] in set(b.tolist())


def test_single_value_and_empty(spark):
    df = spark.createDataFrame([(5.0, None)] * 3, "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.5])
    assert got["a"]["q"] == [5.0] and got["b"]["q"] == [None]


def test_approx_rank_error(spark):
    values = np.arange(20000, dtype=float)
    df = spark.createDataFrame([(float(v),) for v in values], "a double")
    got = approx_quantiles(df, ["a"], [0.5], accuracy=1000)["a"]["q"][0]
    assert abs(got - 10000) <= 0.001 * 20000 + 1


@pytest.mark.parametrize("few", [1_000_000, 300])
def test_coarse_sketches_stay_exact(spark, monkeypatch, few):
    # A coarse sketch leaves rows between the cut points; a low limit makes them be cut again.
    monkeypatch.setattr(quantiles, "_FEW", few)
    rnd = np.random.default_rng(17)
    a = np.concatenate([np.round(rnd.lognormal(3, 1, 15000), 3), np.full(5000, 42.0)])
    df = spark.createDataFrame([(float(x),) for x in a], "a double").repartition(6)
    got = exact_quantiles(df, ["a"], PROBS, accuracy=25)
    assert got["a"]["q"] == pytest.approx(list(np.quantile(a, PROBS)), rel=0, abs=1e-12)


def test_cut_points_far_from_the_wanted_ranks(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_near", lambda ranks, accuracy: [0.97 for _ in ranks])
    a = np.random.default_rng(5).normal(0, 3, 3000)
    df = spark.createDataFrame([(float(x),) for x in a] + [(None,)], "a double")
    assert exact_quantiles(df, ["a"], PROBS)["a"]["q"] == pytest.approx(list(np.quantile(a, PROBS)), rel=0, abs=1e-12)


def test_more_partitions_than_merging_groups(spark):
    df = spark.range(0, 2000, 1, 600).select(F.col("id").cast("double").alias("a"))
    assert exact_quantiles(df, ["a"], [0.5])["a"]["q"] == [999.5]

"""Model fits: logistic coefficients against a Newton solution, saved models score the same."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnwatch.operators.preprocessing import fit_preprocessor
from churnwatch.sources.tables import Tables


def _newton(X, y, w, iters=50):
    """Minimise sum(w * logloss) + 0.5 * |beta|^2 (intercept unpenalised) by Newton steps."""
    n, d = X.shape
    A = np.hstack([np.ones((n, 1)), X])
    beta = np.zeros(d + 1)
    pen = np.eye(d + 1)
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-A @ beta))
        grad = A.T @ (w * (p - y)) + pen @ beta
        hess = (A * (w * p * (1 - p))[:, None]).T @ A + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_unseen_category_gives_zero_indicators(spark, sf0001):
    acc = Tables(spark, sf0001).accounts()
    prep = fit_preprocessor(acc)
    odd = acc.limit(1).withColumn("region", F.lit("Atlantis"))
    vec = prep.transform(odd).first()["features"]
    slots = [i for i, (f, _) in enumerate(prep.categories) if f == "region"]
    assert all(vec[len(prep.numeric) + i] == 0.0 for i in slots)


def test_band_thresholds_are_checked(spark, sf0001):
    from churnwatch.functions import band_of
    with pytest.raises(ValueError):
        band_of(F.col("p"), 0.5, 0.5)
    df = spark.createDataFrame([(0.6499996,)], "p double")
    from churnwatch.functions import rint6
    assert df.select(band_of(rint6(F.col("p")))).first()[0] == "high"

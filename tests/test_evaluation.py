"""Evaluation on hand-set scores, tie rules and known confusion counts."""

from __future__ import annotations

import pytest

from churnwatch.operators import evaluation as ev
from churnwatch.operators.evaluation import grid_threshold
from tests.fixtures import EIGHT

LABELS = [r[-1] for r in EIGHT]


def _scores(spark, labels, probs, group="g"):
    rows = [(group, int(y), float(p)) for y, p in zip(labels, probs)]
    return spark.createDataFrame(rows, "g string, risk_label int, risk_probability double")


def test_no_predicted_positive_gives_zero(spark):
    df = _scores(spark, [1, 0, 1, 0], [0.1, 0.2, 0.3, 0.05])
    m = ev.classification_metrics(df, ["g"], 0.5).first()
    assert m["precision"] == 0.0 and m["f1"] == 0.0


def test_all_thresholds_tie_keep_half(spark):
    df = _scores(spark, [1, 1, 0, 0], [0.95, 0.97, 0.02, 0.05])
    assert ev.best_threshold(df, ["g"]).first()["threshold"] == 0.5


def test_grid_is_double_linspace():
    import numpy as np
    grid = np.linspace(0.10, 0.90, 161)
    assert all(grid_threshold(i) == grid[i] for i in range(161))


def _from_counts(spark, run, tp, fp, fn, tn, thr):
    hi, lo = min(0.999, thr + 0.05), max(0.001, thr - 0.05)
    rows = ([(run, 1, hi)] * tp + [(run, 0, hi)] * fp + [(run, 1, lo)] * fn + [(run, 0, lo)] * tn)
    return spark.createDataFrame(rows, "g string, risk_label int, risk_probability double")


@pytest.mark.parametrize("counts,expected", [
    ((512, 42, 88, 2358), (0.956667, 0.924188, 0.853333, 0.887348)),
    ((524, 47, 76, 2353), (0.959000, 0.917688, 0.873333, 0.894962)),
    ((506, 59, 94, 2341), (0.949000, 0.895575, 0.843333, 0.868670)),
])
def test_confusion_counts_give_metrics(spark, counts, expected):
    m = ev.classification_metrics(_from_counts(spark, "r", *counts, 0.85), ["g"], 0.85).first()
    assert (m["accuracy"], m["precision"], m["recall"], m["f1"]) == pytest.approx(expected, abs=1e-9)


def test_roc_curve_drops_collinear_points(spark):
    df = _scores(spark, [1, 1, 1, 0, 0, 0], [0.9, 0.8, 0.7, 0.3, 0.2, 0.1])
    pts = [(r["point"], r["fpr"], r["tpr"]) for r in ev.roc_curve(df, ["g"]).orderBy("point").collect()]
    assert pts == [(0, 0.0, 0.0), (1, 0.0, 1 / 3), (2, 0.0, 1.0), (3, 1.0, 1.0)]

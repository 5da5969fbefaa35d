"""Calibrated probabilities, reasons for scores and metrics by segment."""

from __future__ import annotations

import math

import pytest

from churnwatch.operators import calibration


def test_calibration_rises_and_is_linear_between_steps(spark):
    # Made up for the test: the labels fall between 0.4 and 0.6, so these scores share a step.
    rows = [(1, 0.2, 0), (1, 0.4, 1), (1, 0.6, 0), (1, 0.9, 1)]
    steps = calibration.fit_calibration(spark.createDataFrame(rows, "run_id bigint, risk_probability double, risk_label int"))
    assert sorted((r["low"], r["high"], r["value"]) for r in steps.collect()) == [(0.2, 0.2, 0.0), (0.4, 0.6, 0.5), (0.9, 0.9, 1.0)]
    asked = [(1, 0.0), (1, 0.3), (1, 0.5), (1, 0.75), (1, 1.0), (2, 0.5)]
    found = calibration.apply_calibration(spark.createDataFrame(asked, "run_id bigint, risk_probability double"), steps)
    got = {(r["run_id"], r["risk_probability"]): r["calibrated_probability"] for r in found.collect()}
    assert got.pop((2, 0.5)) is None
    assert [got[k] for k in sorted(got)] == pytest.approx([0.0, 0.25, 0.5, 0.75, 1.0])

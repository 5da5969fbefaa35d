"""Derived features on the eight-account table and on odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnwatch.columns import ACCOUNT_COLUMNS, DERIVED_FEATURES
from churnwatch.operators.features import account_features, conform_columns, features_sql, renewal_status_check
from churnwatch.operators.preprocessing import features_stage
from tests.fixtures import accounts_df, eight_accounts, eight_rows, with_changes

# tickets_per_account_month .. renewal_support_pressure for the eight accounts.
EXPECTED = [
    (0.857143, 12.307692, 0.166667, 0.333333, 1, 22.5, 16, 1, 8),
    (0.466667, 223.913043, 0.285714, 0.428571, 1, 45, 47, 1, 20),
    (0, 352.272727, 0, 0, 0, 4, 0, 0, 0),
    (0.333333, 34.016393, 0, 0.2, 1, 13.5, 8.5, 0, 6),
    (5, 25.263158, 0.2, 0.4, 1, 44, 28, 1, 13),
    (0.037037, 114.285714, 0.5, 0, 0, 7.5, 5, 0, 0),
    (0.333333, 86.666667, 0.142857, 0.428571, 0, 28, 22.5, 1, 0),
    (0.1, 18.115942, 0, 0, 0, 9.5, 6, 0, 0),
]


def test_eight_account_features(spark):
    rows = account_features(eight_accounts(spark)).orderBy("customer_id").collect()
    for row, expected in zip(rows, EXPECTED):
        for name, value in zip(DERIVED_FEATURES, expected):
            assert row[name] == pytest.approx(value, abs=5e-7), name


def _one(spark, **changes):
    row = with_changes(eight_rows()[0], **changes)
    return account_features(accounts_df(spark, [row])).first()


def test_edge_cases(spark):
    assert _one(spark, support_ticket_count=5, account_age_months=None)["tickets_per_account_month"] == 0.0
    assert _one(spark, support_ticket_count=5, account_age_months=0)["tickets_per_account_month"] == 5.0
    assert _one(spark, support_ticket_count=0, previous_escalations=2)["escalation_rate"] == 0.0
    for days, flag in ((90, 1.0), (91, 0.0), (-5, 1.0), (None, 0.0)):
        assert _one(spark, renewal_due_days=days)["renewal_window_flag"] == flag
    assert _one(spark, satisfaction_score=3.6, product_usage_score=54.99)["poor_experience_flag"] == 1.0
    assert _one(spark, satisfaction_score=3.6, product_usage_score=55.0)["poor_experience_flag"] == 0.0
    inf = _one(spark, monthly_spend=float("inf"))
    assert inf["spend_per_usage_point"] == 0.0 and inf["monthly_spend"] is None
    nan = _one(spark, satisfaction_score=float("nan"), avg_response_time_hours=float("nan"))
    assert nan["satisfaction_score"] is None and nan["response_resolution_gap"] is None
    assert nan["poor_experience_flag"] == 0.0


def test_sql_stage_matches_operator(spark):
    odd = [with_changes(eight_rows()[i], customer_id=f"ODD-{i}", **c) for i, c in enumerate([
        {"monthly_spend": float("inf")}, {"account_age_months": None}, {"support_ticket_count": 0},
        {"satisfaction_score": float("nan")}, {"renewal_due_days": None}, {"product_usage_score": 0.5},
        {"severity_high_count": None}, {"avg_response_time_hours": float("-inf")}])]
    df = accounts_df(spark, eight_rows() + odd)
    direct = account_features(df).orderBy("customer_id").collect()
    staged = features_stage().transform(df)
    staged = staged.select(*[F.col(c) for c in df.columns], *DERIVED_FEATURES).orderBy("customer_id")
    assert "try_divide" in features_sql()
    for a, b in zip(direct, staged.collect()):
        for name in DERIVED_FEATURES:
            x, y = a[name], b[name]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12), (name, x, y)


def test_conform_columns_adds_missing(spark):
    df = eight_accounts(spark).drop("region", "support_ticket_count", "risk_label")
    out = conform_columns(df)
    assert set(ACCOUNT_COLUMNS) <= set(out.columns)
    row = out.first()
    assert row["region"] == "unknown" and row["support_ticket_count"] is None
    assert dict(out.dtypes)["support_ticket_count"] == "bigint"


def test_renewal_status_check(spark):
    rows = [with_changes(eight_rows()[0], renewal_due_days=d, renewal_status=s)
            for d, s in ((-1, "overdue"), (45, "due_soon"), (120, "due_soon"), (None, "not_due"), (10, None))]
    out = renewal_status_check(accounts_df(spark, rows).withColumn("batch_id", F.lit("b")))
    got = [(r["derived_status"], r["agrees"]) for r in out.collect()]
    assert got == [("overdue", True), ("due_soon", True), ("upcoming", False), ("not_due", True),
                   ("due_soon", None)]

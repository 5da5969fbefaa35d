"""Small account tables built by the tests, including odd rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

from churnwatch.columns import LABELLED_COLUMNS

SCHEMA = ("customer_id string, account_age_months bigint, monthly_spend double, contract_type string, "
          "region string, customer_segment string, product_usage_score double, support_ticket_count bigint, "
          "avg_response_time_hours double, avg_resolution_time_hours double, satisfaction_score double, "
          "failed_interactions bigint, previous_escalations bigint, renewal_due_days bigint, renewal_status string, "
          "severity_low_count bigint, severity_medium_count bigint, severity_high_count bigint, "
          "severity_critical_count bigint, risk_label int")

# Eight accounts: age, spend, contract, region, segment, usage, tickets, response, resolution,
# satisfaction, failed, escalations, due days, status, low, medium, high, critical, label.
EIGHT = [
    (7, 640.0, "annual", "APAC", "SMB", 52.0, 6, 7.5, 30.0, 3.1, 2, 1, 75, "upcoming", 1, 3, 1, 1, 0),
    (30, 5150.0, "monthly", "Latin America", "Enterprise", 23.0, 14, 21.0, 66.0, 1.6, 6, 4, -12, "overdue", 3, 5, 4, 2, 1),
    (96, 31000.0, "multi_year", "Europe", "Strategic", 88.0, 0, 1.0, 5.0, 4.9, 0, 0, 340, "not_due", 0, 0, 0, 0, 0),
    (15, 2075.0, "annual", "North America", "Mid-Market", 61.0, 5, 5.5, 19.0, 3.7, 1, 0, 33, "due_soon", 3, 1, 1, 0, 0),
    (2, 480.0, "monthly", "APAC", "SMB", 19.0, 10, 14.0, 58.0, 2.4, 3, 2, 5, "due_soon", 2, 4, 3, 1, 1),
    (54, 8800.0, "multi_year", "Europe", "Enterprise", 77.0, 2, 2.0, 9.5, 4.4, 0, 1, 205, "not_due", 2, 0, 0, 0, 0),
    (21, 3900.0, "annual", "Europe", "Mid-Market", 45.0, 7, 9.0, 37.0, 2.9, 4, 1, 110, "upcoming", 2, 2, 2, 1, 1),
    (40, 1250.0, "monthly", "North America", "SMB", 69.0, 4, 3.5, 13.0, 4.1, 1, 0, 150, "not_due", 3, 1, 0, 0, 0),
]

# Invented probabilities of the eight accounts.
EIGHT_P = [0.35, 0.90, 0.05, 0.60, 0.45, 0.15, 0.75, 0.25]


def eight_rows():
    return [(f"ACME-{i:03d}",) + r for i, r in enumerate(EIGHT)]


def accounts_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def eight_accounts(spark):
    return accounts_df(spark, eight_rows())


def with_changes(row: tuple, **changes) -> tuple:
    """A copy of a full account row (id first) with named columns replaced."""
    values = dict(zip(LABELLED_COLUMNS, row))
    values.update(changes)
    return tuple(values[c] for c in LABELLED_COLUMNS)

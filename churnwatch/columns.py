"""Column roles of the account tables.

The account table has an id, 18 account columns (14 numeric, 4 categorical)
and, for labelled data, a 0/1 risk label.  Feature derivation adds nine
numeric features; the model's numeric inputs are the 14 numeric account
columns followed by the nine derived ones.
"""

ID = "customer_id"
LABEL = "risk_label"

# The 18 account columns in table order.
ACCOUNT_COLUMNS = (
    "account_age_months",
    "monthly_spend",
    "contract_type",
    "region",
    "customer_segment",
    "product_usage_score",
    "support_ticket_count",
    "avg_response_time_hours",
    "avg_resolution_time_hours",
    "satisfaction_score",
    "failed_interactions",
    "previous_escalations",
    "renewal_due_days",
    "renewal_status",
    "severity_low_count",
    "severity_medium_count",
    "severity_high_count",
    "severity_critical_count",
)

CATEGORICAL_COLUMNS = ("contract_type", "region", "customer_segment", "renewal_status")

MEASURE_COLUMNS = (
    "monthly_spend",
    "product_usage_score",
    "avg_response_time_hours",
    "avg_resolution_time_hours",
    "satisfaction_score",
)

NUMERIC_COLUMNS = tuple(c for c in ACCOUNT_COLUMNS if c not in CATEGORICAL_COLUMNS)
COUNT_COLUMNS = tuple(c for c in NUMERIC_COLUMNS if c not in MEASURE_COLUMNS)

DERIVED_FEATURES = (
    "tickets_per_account_month",
    "spend_per_usage_point",
    "escalation_rate",
    "high_severity_ticket_share",
    "renewal_window_flag",
    "response_resolution_gap",
    "support_pressure_score",
    "poor_experience_flag",
    "renewal_support_pressure",
)

MODEL_NUMERIC = NUMERIC_COLUMNS + DERIVED_FEATURES

LABELLED_COLUMNS = (ID,) + ACCOUNT_COLUMNS + (LABEL,)


def spark_type(column: str) -> str:
    """SQL type name of an account column, id or label."""
    if column == LABEL:
        return "int"
    if column in COUNT_COLUMNS:
        return "bigint"
    if column in MEASURE_COLUMNS or column in DERIVED_FEATURES:
        return "double"
    return "string"


# Risk bands and the retention action that goes with each.
BANDS = ("low", "medium", "high")
ACTIONS = {
    "low": "monitor normally",
    "medium": "proactive follow-up",
    "high": "urgent retention/escalation review",
}
DEFAULT_MEDIUM = 0.35
DEFAULT_HIGH = 0.65

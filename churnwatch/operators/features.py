"""Derived churn-risk features and column conformance.

Feature derivation is one projection: it never shuffles and runs inside a
single code-generated stage next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from churnwatch.columns import ACCOUNT_COLUMNS, CATEGORICAL_COLUMNS, DERIVED_FEATURES, spark_type
from churnwatch.functions import finite_or_null


def _z(x: str) -> str:
    return f"coalesce(CASE WHEN isnan(CAST({x} AS DOUBLE)) THEN NULL ELSE CAST({x} AS DOUBLE) END, 0.0D)"


def _div(a: str, b: str) -> str:
    q = f"try_divide(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))"
    return f"coalesce(CASE WHEN isnan({q}) OR abs({q}) = double('inf') THEN NULL ELSE {q} END, 0.0D)"


def _at_least_one(x: str) -> str:
    # A null stays null here, so the ratio falls back to 0.
    return f"CASE WHEN {x} < 1 THEN 1 ELSE {x} END"


_SEVERE = f"({_z('severity_high_count')} + {_z('severity_critical_count')})"
_WINDOW = "CASE WHEN renewal_due_days <= 90 THEN 1.0D ELSE 0.0D END"

# The nine derived features as SQL expressions over the account columns.  The
# same text drives the DataFrame operator and the persisted pipeline stage.
FEATURE_SQL = {
    "tickets_per_account_month": _div("support_ticket_count", _at_least_one("account_age_months")),
    "spend_per_usage_point": _div("monthly_spend", _at_least_one("product_usage_score")),
    "escalation_rate": _div("previous_escalations", "support_ticket_count"),
    "high_severity_ticket_share": _div(_SEVERE, "support_ticket_count"),
    "renewal_window_flag": _WINDOW,
    "response_resolution_gap": "CAST(avg_resolution_time_hours AS DOUBLE) - CAST(avg_response_time_hours AS DOUBLE)",
    "support_pressure_score": (f"{_z('support_ticket_count')} + 2.0D * {_z('failed_interactions')}"
                               f" + 3.0D * {_z('previous_escalations')} + 1.5D * {_SEVERE}"),
    "poor_experience_flag": "CASE WHEN satisfaction_score <= 3.6 AND product_usage_score < 55 THEN 1.0D ELSE 0.0D END",
    "renewal_support_pressure": f"({_WINDOW}) * ({_z('support_ticket_count')} + {_z('failed_interactions')})",
}


def finite_sql(e: str) -> str:
    """SQL: the double value, or null when it is NaN or infinite."""
    return f"CASE WHEN isnan({e}) OR abs({e}) = double('inf') THEN NULL ELSE {e} END"


def features_sql() -> str:
    """A statement deriving the nine features, for a ``SQLTransformer`` stage."""
    cols = ", ".join(f"{finite_sql('CAST(' + FEATURE_SQL[n] + ' AS DOUBLE)')} AS `{n}`" for n in DERIVED_FEATURES)
    return f"SELECT *, {cols} FROM __THIS__"


def account_features(df: DataFrame) -> DataFrame:
    """Add the nine derived features; then every NaN or infinite double becomes null.

    Input columns are kept in place; the features follow them.
    """
    out = df.select("*", *[F.expr(FEATURE_SQL[name]).cast("double").alias(name) for name in DERIVED_FEATURES])
    doubles = {f.name for f in out.schema.fields if isinstance(f.dataType, DoubleType)}
    return out.select(*[finite_or_null(F.col(f"`{c}`")).alias(c) if c in doubles else F.col(f"`{c}`")
                        for c in out.columns])


def conform_columns(df: DataFrame) -> DataFrame:
    """Add each absent account column: numerics as typed nulls, categoricals as 'unknown'.

    Existing columns, and their nulls, are left as they are.
    """
    missing = [c for c in ACCOUNT_COLUMNS if c not in df.columns]
    if not missing:
        return df
    added = [(F.lit("unknown") if c in CATEGORICAL_COLUMNS else F.lit(None).cast(spark_type(c))).alias(c)
             for c in missing]
    return df.select("*", *added)


def renewal_status_expr(days) -> Column:
    """overdue when days < 0, due_soon when <= 45, upcoming when <= 120, else not_due (null too)."""
    d = F.col(days) if isinstance(days, str) else days
    return (F.when(d < F.lit(0), F.lit("overdue"))
            .when(d <= F.lit(45), F.lit("due_soon"))
            .when(d <= F.lit(120), F.lit("upcoming"))
            .otherwise(F.lit("not_due")))


def renewal_status_check(df: DataFrame, keep=("batch_id", "customer_id")) -> DataFrame:
    """Recompute renewal status from the days to renewal and compare it with the stored one."""
    derived = renewal_status_expr("renewal_due_days")
    stored = F.col("renewal_status")
    return df.select(*keep, "renewal_due_days",
                     stored.alias("stored_status"),
                     derived.alias("derived_status"),
                     F.when(stored.isNull(), F.lit(None).cast("boolean"))
                     .otherwise(stored == derived).alias("agrees"))

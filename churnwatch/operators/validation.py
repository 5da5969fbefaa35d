"""Input checks before training, scoring and monitoring.

Each check returns a small report table ``(check, passed, observed)`` computed
with one aggregate pass; ``require_passed`` turns a report into an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.columns import ACCOUNT_COLUMNS, ID, LABEL

PREDICTION_COLUMNS = (ID, "risk_probability", "risk_category", "recommended_action")


def _missing(df: DataFrame, required) -> list[str]:
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def _report_row(check: str, passed, observed):
    return F.struct(F.lit(check).alias("check"), passed.cast("boolean").alias("passed"),
                    observed.cast("string").alias("observed"))


def validate_training(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Four checks in order: non_empty, required_columns, label_not_null, label_binary."""
    missing = _missing(df, ACCOUNT_COLUMNS + (label,))
    has_label = label in df.columns
    if has_label:
        lab = F.col(label)
        labels = F.array_sort(F.collect_set(lab.cast("bigint")))
        stats = df.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(lab.isNull()).alias("nulls"),
                       labels.alias("labels"))
        null_check = _report_row("label_not_null", F.col("nulls") == 0, F.col("nulls"))
        binary_check = _report_row("label_binary",
                                   F.col("labels") == F.array(F.lit(0).cast("bigint"), F.lit(1).cast("bigint")),
                                   F.array_join(F.col("labels").cast("array<string>"), ","))
    else:
        stats = df.agg(F.count(F.lit(1)).alias("n"))
        null_check = _report_row("label_not_null", F.lit(False), F.lit(""))
        binary_check = _report_row("label_binary", F.lit(False), F.lit(""))
    rows = F.array(
        _report_row("non_empty", F.col("n") > 0, F.col("n")),
        _report_row("required_columns", F.lit(not missing), F.lit(",".join(missing))),
        null_check,
        binary_check,
    )
    return stats.select(F.inline(rows))


def validate_scoring_batches(df: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Per batch: non_empty (its row count) and required_columns (the 18 account columns)."""
    missing = _missing(df, ACCOUNT_COLUMNS)
    counts = df.groupBy(batch_col).agg(F.count(F.lit(1)).alias("n"))
    rows = F.array(
        _report_row("non_empty", F.col("n") > 0, F.col("n")),
        _report_row("required_columns", F.lit(not missing), F.lit(",".join(missing))),
    )
    return counts.select(batch_col, F.inline(rows))


def validate_scoring_input(df: DataFrame) -> DataFrame:
    """Checks of one scoring input as a whole: non_empty and required_columns."""
    missing = _missing(df, ACCOUNT_COLUMNS)
    stats = df.agg(F.count(F.lit(1)).alias("n"))
    rows = F.array(
        _report_row("non_empty", F.col("n") > 0, F.col("n")),
        _report_row("required_columns", F.lit(not missing), F.lit(",".join(missing))),
    )
    return stats.select(F.inline(rows))


def validate_predictions(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One check: the four prediction columns are present by exact name."""
    missing = _missing(df, PREDICTION_COLUMNS)
    return spark.createDataFrame([("required_columns", not missing, ",".join(missing))],
                                 "check string, passed boolean, observed string")


class ValidationError(ValueError):
    """An input table failed a check."""


def require_passed(report: DataFrame, context: str) -> None:
    """Raise ``ValidationError`` naming the failed checks of a small report table."""
    failed = [r for r in report.where(~F.col("passed")).collect()]
    if failed:
        details = "; ".join(f"{r['check']} (observed: {r['observed']})" for r in failed)
        raise ValidationError(f"{context} failed validation: {details}")


def require_columns(df: DataFrame, required, context: str) -> None:
    missing = _missing(df, required)
    if missing:
        raise ValidationError(f"{context} is missing required columns: {', '.join(missing)}")

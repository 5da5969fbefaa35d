"""Jobs fitting the model's preprocessing on the labelled accounts and applying it to batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwatch.operators import preprocessing as prep
from churnwatch.operators.features import account_features
from churnwatch.sources.tables import Tables


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    feats = account_features(Tables(spark, root).accounts())
    return prep.medians_table(spark, prep.fit_medians(feats, exact=True))


def approx_impute_median(spark: SparkSession, root: str) -> DataFrame:
    feats = account_features(Tables(spark, root).accounts())
    return prep.medians_table(spark, prep.fit_medians(feats, exact=False))


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    return prep.modes_table(Tables(spark, root).accounts()).orderBy("_order").drop("_order")


def standardize_stats(spark: SparkSession, root: str) -> DataFrame:
    feats = account_features(Tables(spark, root).accounts())
    medians = prep.fit_medians(feats)
    scaling = prep.fit_standardize(feats, medians)
    return spark.createDataFrame([(c, m, s, sc) for c, (m, s, sc) in scaling.items()],
                                 "feature string, mean double, std double, scale double")


def one_hot_categories(spark: SparkSession, root: str) -> DataFrame:
    acc = Tables(spark, root).accounts()
    modes = {r["feature"]: r["mode"] for r in prep.modes_table(acc).collect()}
    return prep.one_hot_table(acc, modes)


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    acc = Tables(spark, root).accounts()
    fitted = prep.fit_preprocessor(acc)
    return fitted.transform(acc)


def batch_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    fitted = prep.fit_preprocessor(t.accounts())
    return fitted.transform(t.scoring_batches(), keep=("batch_id", "customer_id"))


# Reference SQL (DuckDB) of the deterministic fits above; the tests compare each job with it.

def _features_sql() -> str:
    from churnwatch.plans.accounts import ACCOUNT_FEATURES_SQL
    return ACCOUNT_FEATURES_SQL


_MODEL_NUMERIC = ("account_age_months", "monthly_spend", "product_usage_score", "support_ticket_count",
                  "avg_response_time_hours", "avg_resolution_time_hours", "satisfaction_score",
                  "failed_interactions", "previous_escalations", "renewal_due_days", "severity_low_count",
                  "severity_medium_count", "severity_high_count", "severity_critical_count",
                  "tickets_per_account_month", "spend_per_usage_point", "escalation_rate",
                  "high_severity_ticket_share", "renewal_window_flag", "response_resolution_gap",
                  "support_pressure_score", "poor_experience_flag", "renewal_support_pressure")
_CATEGORICAL = ("contract_type", "region", "customer_segment", "renewal_status")

IMPUTE_MEDIAN_SQL = f"""
WITH f AS ({_features_sql()})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, coalesce(median({c}::DOUBLE), 0.0) AS median FROM f" for c in _MODEL_NUMERIC)

_MEDIANS = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, coalesce(median({c}::DOUBLE), 0.0) AS median FROM f" for c in _MODEL_NUMERIC)
_FILLED = ", ".join(
    f"coalesce({c}::DOUBLE, (SELECT median FROM m WHERE feature = '{c}')) AS {c}" for c in _MODEL_NUMERIC)

STANDARDIZE_STATS_SQL = f"""
WITH f AS ({_features_sql()}),
m AS ({_MEDIANS}),
filled AS (SELECT {_FILLED} FROM f),
s AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS std FROM filled" for c in _MODEL_NUMERIC) + """)
SELECT feature, mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale FROM s"""

_MODE_CTE = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i} AS ord, {c} AS value FROM risk_accounts" for i, c in enumerate(_CATEGORICAL))

IMPUTE_MODE_SQL = f"""
WITH v AS ({_MODE_CTE}),
c AS (SELECT feature, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) AS rn FROM c),
f AS (SELECT DISTINCT feature, ord FROM v)
SELECT f.feature, r.value AS mode, coalesce(r.n, 0) AS rows FROM f LEFT JOIN r ON r.feature = f.feature AND r.rn = 1"""

ONE_HOT_CATEGORIES_SQL = f"""
WITH v AS ({_MODE_CTE}),
m AS ({IMPUTE_MODE_SQL.replace('WITH v AS', 'WITH v2 AS').replace('FROM v ', 'FROM v2 ').replace('FROM v)', 'FROM v2)')}),
filled AS (SELECT v.feature, v.ord, coalesce(v.value, m.mode) AS category FROM v JOIN m USING (feature)),
cats AS (SELECT DISTINCT feature, ord, category FROM filled WHERE category IS NOT NULL)
SELECT feature, category, (row_number() OVER (ORDER BY ord, category) - 1)::INTEGER AS slot FROM cats"""

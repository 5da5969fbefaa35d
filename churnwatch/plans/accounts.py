"""Jobs over the labelled accounts and upload batches: loading, checks, features, samples, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.columns import ACCOUNT_COLUMNS, ID, LABEL, MEASURE_COLUMNS
from churnwatch.operators import features, history, profiling, sampling, validation
from churnwatch.session import work_dir
from churnwatch.sources.sinks import write_table
from churnwatch.sources.tables import Tables, load_accounts as _load, table_path


def load_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The labelled account table read by column name into typed columns."""
    return _load(spark, table_path(root, "risk_accounts"))


def account_features(spark: SparkSession, root: str) -> DataFrame:
    return features.account_features(Tables(spark, root).accounts())


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    return features.conform_columns(Tables(spark, root).scoring_batches())


def assign_upload_ids(spark: SparkSession, root: str) -> DataFrame:
    return sampling.assign_upload_ids(Tables(spark, root).scoring_batches())


def renewal_status_from_days(spark: SparkSession, root: str) -> DataFrame:
    return features.renewal_status_check(Tables(spark, root).scoring_batches())


def validate_training_table(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_training(Tables(spark, root).accounts())


def validate_scoring_batch(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_scoring_batches(Tables(spark, root).scoring_batches())


def validate_predictions(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_predictions(spark, Tables(spark, root).risk_scores())


def stratified_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return sampling.stratified_split(Tables(spark, root).accounts_as_stored(), seed=seed)


def store_splits(spark: SparkSession, root: str, seed: int = 42, path: str | None = None) -> DataFrame:
    """Write the splits as one table partitioned by split, read it back and count rows per split and label."""
    path = path or f"{work_dir(spark, 'splits')}/splits"
    split = sampling.stratified_split(Tables(spark, root).accounts_as_stored(), seed=seed)
    write_table(split, path, partition_by="split")
    stored = spark.read.parquet(path)
    return stored.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))


def sample_unlabelled(spark: SparkSession, root: str, rows: int = 750, seed: int = 2026) -> DataFrame:
    return sampling.sample_unlabelled(Tables(spark, root).accounts_as_stored(), rows=rows, seed=seed)


def make_demo_batch(spark: SparkSession, root: str, rows: int = 750, seed: int = 2026,
                    share: float = 0.28) -> DataFrame:
    return sampling.make_demo_batch(Tables(spark, root).accounts_as_stored(), rows=rows, seed=seed, share=share)


def rule_risk_score(spark: SparkSession, root: str) -> DataFrame:
    scored = sampling.rule_risk_score(Tables(spark, root).accounts())
    return scored.select(ID, LABEL, "score")


def quantile_label(spark: SparkSession, root: str, noise: float = 0.55, seed: int = 42) -> DataFrame:
    scored = sampling.rule_risk_score(Tables(spark, root).accounts())
    return sampling.quantile_label(scored, noise=noise, seed=seed)


def inject_nulls(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    acc = Tables(spark, root).accounts_as_stored()
    return sampling.inject_nulls(acc.select(ID, *ACCOUNT_COLUMNS, LABEL), seed=seed)


def inject_drift(spark: SparkSession, root: str, share: float = 0.28, seed: int = 2026) -> DataFrame:
    return sampling.inject_drift(Tables(spark, root).scoring_batches(), share=share, seed=seed)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return sampling.class_weights(Tables(spark, root).accounts())


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profiling.label_distribution(Tables(spark, root).accounts())


def numeric_histograms(spark: SparkSession, root: str) -> DataFrame:
    return profiling.numeric_histograms(Tables(spark, root).accounts())


def risk_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return profiling.risk_rate_by_segment(Tables(spark, root).accounts())


def account_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every account's versions over time from the weekly uploads, to look up its state on any past date.

    With the ``path`` of an existing history the uploads are added to it, and late ones correct its versions.
    """
    path = path or work_dir(spark, "history")
    return history.update_history(Tables(spark, root).scoring_batches(), path)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profiling.correlation_matrix(Tables(spark, root).accounts())


def top_risk_indicators(spark: SparkSession, root: str) -> DataFrame:
    return profiling.top_risk_indicators(profiling.correlation_matrix(Tables(spark, root).accounts()))


def profile_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the five profiles of the labelled accounts and return an index of what was written."""
    return write_profiles(Tables(spark, root).accounts(), out or work_dir(spark, "profile"))


def write_profiles(accounts: DataFrame, out: str) -> DataFrame:
    spark = accounts.sparkSession
    corr = profiling.correlation_matrix(accounts)
    parts = {
        "label_distribution": profiling.label_distribution(accounts),
        "numeric_histograms": profiling.numeric_histograms(accounts),
        "risk_rate_by_segment": profiling.risk_rate_by_segment(accounts),
        "correlation_matrix": corr,
        "top_risk_indicators": profiling.top_risk_indicators(corr),
    }
    index = []
    for name, df in parts.items():
        path = f"{out}/{name}"
        write_table(df, path)
        index.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(index, "profile string, path string, rows bigint")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# deterministic jobs above return; the tests compare each job with it.

def _clean(col: str) -> str:
    return f"CASE WHEN isnan({col}) OR NOT isfinite({col}) THEN NULL ELSE {col} END"


_MEASURES = ("monthly_spend", "product_usage_score", "avg_response_time_hours",
             "avg_resolution_time_hours", "satisfaction_score")
_NAN_TO_NULL = ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in _MEASURES else c
    for c in ("customer_id",) + ACCOUNT_COLUMNS + ("risk_label",))

LOAD_ACCOUNTS_SQL = f"SELECT {_NAN_TO_NULL} FROM risk_accounts"


def _div(a: str, b: str) -> str:
    q = f"(({a})::DOUBLE / ({b})::DOUBLE)"
    return (f"CASE WHEN ({b}) IS NULL OR ({a}) IS NULL OR ({b}) = 0 OR isnan(({a})::DOUBLE) "
            f"OR isnan(({b})::DOUBLE) OR NOT isfinite({q}) THEN 0.0 ELSE {q} END")


def _z(c: str) -> str:
    return f"coalesce(CASE WHEN isnan(({c})::DOUBLE) THEN NULL ELSE ({c})::DOUBLE END, 0.0)"


_WINDOW_FLAG = "CASE WHEN renewal_due_days <= 90 THEN 1.0 ELSE 0.0 END"
_RAW_FEATURES = f"""
    {_div('support_ticket_count', 'CASE WHEN account_age_months < 1 THEN 1 ELSE account_age_months END')}
        AS tickets_per_account_month,
    {_div('monthly_spend', 'CASE WHEN product_usage_score < 1 THEN 1 ELSE product_usage_score END')}
        AS spend_per_usage_point,
    {_div('previous_escalations', 'support_ticket_count')} AS escalation_rate,
    {_div(_z('severity_high_count') + ' + ' + _z('severity_critical_count'), 'support_ticket_count')}
        AS high_severity_ticket_share,
    {_WINDOW_FLAG} AS renewal_window_flag,
    avg_resolution_time_hours - avg_response_time_hours AS response_resolution_gap,
    {_z('support_ticket_count')} + 2 * {_z('failed_interactions')} + 3 * {_z('previous_escalations')}
        + 1.5 * ({_z('severity_high_count')} + {_z('severity_critical_count')}) AS support_pressure_score,
    CASE WHEN satisfaction_score <= 3.6 AND product_usage_score < 55 THEN 1.0 ELSE 0.0 END AS poor_experience_flag,
    ({_WINDOW_FLAG}) * ({_z('support_ticket_count')} + {_z('failed_interactions')}) AS renewal_support_pressure"""

_FEATURE_NAMES = ("tickets_per_account_month", "spend_per_usage_point", "escalation_rate",
                  "high_severity_ticket_share", "renewal_window_flag", "response_resolution_gap",
                  "support_pressure_score", "poor_experience_flag", "renewal_support_pressure")
_FEATURE_OUT = ", ".join(
    [(_clean(c) + f" AS {c}") if c in _MEASURES else c for c in ("customer_id",) + ACCOUNT_COLUMNS + ("risk_label",)]
    + [f"{_clean(c + '::DOUBLE')} AS {c}" for c in _FEATURE_NAMES])

ACCOUNT_FEATURES_SQL = f"""
WITH loaded AS ({LOAD_ACCOUNTS_SQL}),
raw AS (SELECT *, {_RAW_FEATURES} FROM loaded)
SELECT {_FEATURE_OUT} FROM raw"""

CONFORM_COLUMNS_SQL = "SELECT * FROM scoring_batches"

RENEWAL_STATUS_FROM_DAYS_SQL = """
SELECT batch_id, customer_id, renewal_due_days, renewal_status AS stored_status,
       CASE WHEN renewal_due_days < 0 THEN 'overdue' WHEN renewal_due_days <= 45 THEN 'due_soon'
            WHEN renewal_due_days <= 120 THEN 'upcoming' ELSE 'not_due' END AS derived_status,
       CASE WHEN renewal_status IS NULL THEN NULL
            ELSE renewal_status = (CASE WHEN renewal_due_days < 0 THEN 'overdue' WHEN renewal_due_days <= 45
                 THEN 'due_soon' WHEN renewal_due_days <= 120 THEN 'upcoming' ELSE 'not_due' END) END AS agrees
FROM scoring_batches"""

VALIDATE_TRAINING_TABLE_SQL = """
WITH s AS (SELECT count(*) AS n, count(*) FILTER (WHERE risk_label IS NULL) AS nulls,
                  list_sort(list_distinct(list(risk_label) FILTER (WHERE risk_label IS NOT NULL))) AS labels
           FROM risk_accounts)
SELECT 'non_empty' AS "check", n > 0 AS passed, n::VARCHAR AS observed FROM s
UNION ALL SELECT 'required_columns', true, '' FROM s
UNION ALL SELECT 'label_not_null', nulls = 0, nulls::VARCHAR FROM s
UNION ALL SELECT 'label_binary', labels = [0, 1], array_to_string(labels, ',') FROM s"""

VALIDATE_SCORING_BATCH_SQL = """
SELECT batch_id, 'non_empty' AS "check", count(*) > 0 AS passed, count(*)::VARCHAR AS observed
FROM scoring_batches GROUP BY batch_id
UNION ALL
SELECT DISTINCT batch_id, 'required_columns', true, '' FROM scoring_batches"""

VALIDATE_PREDICTIONS_SQL = """
SELECT 'required_columns' AS "check", false AS passed, 'recommended_action,risk_category' AS observed"""

RULE_RISK_SCORE_SQL = """
WITH a AS (""" + LOAD_ACCOUNTS_SQL + """),
p AS (SELECT quantile_cont(monthly_spend, 0.85) AS p85 FROM a WHERE isfinite(monthly_spend))
SELECT customer_id, risk_label,
  CASE WHEN support_ticket_count IS NULL OR avg_response_time_hours IS NULL OR NOT isfinite(avg_response_time_hours)
         OR avg_resolution_time_hours IS NULL OR NOT isfinite(avg_resolution_time_hours)
         OR product_usage_score IS NULL OR NOT isfinite(product_usage_score)
         OR satisfaction_score IS NULL OR NOT isfinite(satisfaction_score)
         OR failed_interactions IS NULL OR previous_escalations IS NULL OR severity_high_count IS NULL
         OR severity_critical_count IS NULL OR renewal_due_days IS NULL OR account_age_months IS NULL
         OR monthly_spend IS NULL OR NOT isfinite(monthly_spend) THEN NULL
  ELSE 0.115 * support_ticket_count + 0.030 * avg_response_time_hours + 0.007 * avg_resolution_time_hours
     - 0.030 * product_usage_score - 0.78 * satisfaction_score + 0.46 * failed_interactions
     + 0.78 * previous_escalations + 0.31 * severity_high_count + 0.72 * severity_critical_count
     + CASE WHEN contract_type = 'monthly' THEN 0.80 ELSE 0 END
     - CASE WHEN contract_type = 'multi_year' THEN 0.45 ELSE 0 END
     + CASE WHEN customer_segment = 'SMB' THEN 0.28 ELSE 0 END
     - CASE WHEN customer_segment = 'Strategic' THEN 0.18 ELSE 0 END
     + CASE WHEN renewal_due_days < 0 THEN 1.28 ELSE 0 END
     + CASE WHEN renewal_due_days >= 0 AND renewal_due_days <= 45 THEN 0.82 ELSE 0 END
     + CASE WHEN account_age_months < 6 THEN 0.62 ELSE 0 END
     + CASE WHEN monthly_spend > p85 AND product_usage_score < 45 THEN 0.90 ELSE 0 END
     + CASE WHEN support_ticket_count >= 9 AND satisfaction_score <= 3.6 THEN 0.95 ELSE 0 END
     + CASE WHEN failed_interactions >= 4 AND previous_escalations >= 1 THEN 0.85 ELSE 0 END
     + CASE WHEN severity_critical_count >= 2 OR severity_high_count >= 5 THEN 0.88 ELSE 0 END
  END::DOUBLE AS score
FROM a, p"""

CLASS_WEIGHTS_SQL = """
SELECT risk_label, count(*) AS rows, (SELECT count(*) FROM risk_accounts) / (2.0 * count(*)) AS weight
FROM risk_accounts GROUP BY risk_label"""

LABEL_DISTRIBUTION_SQL = """
SELECT risk_label, count(*) AS rows, count(*) / (SELECT count(*) FROM risk_accounts)::DOUBLE AS share
FROM risk_accounts GROUP BY risk_label"""

RISK_RATE_BY_SEGMENT_SQL = """
SELECT customer_segment, count(*) AS accounts, avg(risk_label) AS risk_rate
FROM risk_accounts GROUP BY customer_segment"""

_HIST_COLS = ("account_age_months", "monthly_spend", "product_usage_score", "support_ticket_count",
              "avg_resolution_time_hours", "satisfaction_score", "failed_interactions", "previous_escalations")
NUMERIC_HISTOGRAMS_SQL = """
WITH v AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c}::DOUBLE AS value FROM risk_accounts WHERE isfinite({c}::DOUBLE)"
    for c in _HIST_COLS) + """),
r AS (SELECT feature, min(value) AS mn, max(value) AS mx FROM v GROUP BY feature),
e AS (SELECT feature, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM r),
b AS (SELECT e.feature, i AS bin, lo + i * ((hi - lo) / 30) AS lower, lo + (i + 1) * ((hi - lo) / 30) AS upper, hi
      FROM e, range(30) t(i))
SELECT b.feature, b.bin::INTEGER AS bin, b.lower, b.upper,
       count(v.value) AS rows
FROM b LEFT JOIN v ON v.feature = b.feature AND v.value >= b.lower
     AND (v.value < b.upper OR (b.bin = 29 AND v.value <= b.hi))
GROUP BY b.feature, b.bin, b.lower, b.upper"""

_NUM = ("account_age_months", "monthly_spend", "product_usage_score", "support_ticket_count",
        "avg_response_time_hours", "avg_resolution_time_hours", "satisfaction_score", "failed_interactions",
        "previous_escalations", "renewal_due_days", "severity_low_count", "severity_medium_count",
        "severity_high_count", "severity_critical_count", "risk_label")
CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
        CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
             THEN {'1.0' if a == b else 'greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x))))'}
        END AS r
        FROM (SELECT CASE WHEN isfinite({a}::DOUBLE) THEN {a}::DOUBLE END AS x,
                     CASE WHEN isfinite({b}::DOUBLE) THEN {b}::DOUBLE END AS y FROM risk_accounts)"""
    for a in _NUM for b in _NUM)

TOP_RISK_INDICATORS_SQL = """
WITH c AS (""" + CORRELATION_MATRIX_SQL + """)
SELECT row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, column_a)::INTEGER AS rank,
       column_a AS feature, r AS correlation
FROM c WHERE column_b = 'risk_label' AND column_a <> 'risk_label'"""

STORE_SPLITS_COUNTS_SQL = """
SELECT risk_label, count(*) AS rows FROM risk_accounts GROUP BY risk_label"""

_VALUES = ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" if c in MEASURE_COLUMNS else c for c in ACCOUNT_COLUMNS)
_GREATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in ACCOUNT_COLUMNS)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in ACCOUNT_COLUMNS)

ACCOUNT_HISTORY_SQL = f"""
WITH x AS (SELECT customer_id, as_of, received_at, {_VALUES} FROM scoring_batches WHERE customer_id IS NOT NULL),
s AS (SELECT * FROM x QUALIFY row_number() OVER (PARTITION BY customer_id, as_of
                                                 ORDER BY received_at DESC NULLS LAST, {_GREATEST_FIRST}) = 1),
c AS (SELECT *, lag(as_of) OVER w IS NULL OR {_CHANGED} AS changed FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY as_of)),
v AS (SELECT *, sum(changed::INTEGER) OVER (PARTITION BY customer_id ORDER BY as_of) AS version FROM c),
g AS (SELECT customer_id, version::BIGINT AS version, min(as_of) AS valid_from, count(*) AS snapshots,
             {", ".join(f"min({c}) AS {c}" for c in ACCOUNT_COLUMNS)} FROM v GROUP BY customer_id, version)
SELECT customer_id, version, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       snapshots, {", ".join(ACCOUNT_COLUMNS)} FROM g"""

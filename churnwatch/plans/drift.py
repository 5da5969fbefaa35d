"""Drift jobs: a scoring batch (default the newest scored week) against the training accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwatch.columns import ACCOUNT_COLUMNS, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from churnwatch.operators import drift, reports, validation
from churnwatch.session import work_dir
from churnwatch.sources.sinks import write_json_record, write_table
from churnwatch.sources.tables import Tables

DEFAULT_BATCH = "wk-2026-48"


def _sides(spark: SparkSession, root: str, batch_id: str):
    t = Tables(spark, root)
    current = t.scoring_batches().where(F.col("batch_id") == F.lit(batch_id))
    return t.accounts(), current


def _batch_predictions(spark: SparkSession, root: str, batch_id: str) -> DataFrame:
    scores = Tables(spark, root).risk_scores().where(F.col("batch_id") == F.lit(batch_id))
    return reports.with_band(reports.current_batch_scores(scores))


def quantile_bin_edges(spark: SparkSession, root: str) -> DataFrame:
    edges = drift.fit_numeric_edges(Tables(spark, root).accounts(), NUMERIC_COLUMNS)
    return drift.edges_table(spark, edges)


def numeric_psi(spark: SparkSession, root: str, batch_id: str = DEFAULT_BATCH) -> DataFrame:
    base, cur = _sides(spark, root, batch_id)
    return drift.numeric_psi(cur, drift.fit_numeric_edges(base, NUMERIC_COLUMNS))


def approx_numeric_psi(spark: SparkSession, root: str, batch_id: str = DEFAULT_BATCH) -> DataFrame:
    base, cur = _sides(spark, root, batch_id)
    return drift.numeric_psi(cur, drift.fit_numeric_edges(base, NUMERIC_COLUMNS, exact=False))


def categorical_psi(spark: SparkSession, root: str, batch_id: str = DEFAULT_BATCH) -> DataFrame:
    base, cur = _sides(spark, root, batch_id)
    return drift.categorical_psi(base, cur, CATEGORICAL_COLUMNS)


def mean_shift(spark: SparkSession, root: str, batch_id: str = DEFAULT_BATCH) -> DataFrame:
    base, cur = _sides(spark, root, batch_id)
    return drift.mean_shift(base, cur, NUMERIC_COLUMNS)


def category_shift(spark: SparkSession, root: str, batch_id: str = DEFAULT_BATCH) -> DataFrame:
    base, cur = _sides(spark, root, batch_id)
    return drift.category_shift(base, cur, CATEGORICAL_COLUMNS)


def feature_drift_report(spark: SparkSession, root: str, batch_id: str = DEFAULT_BATCH) -> DataFrame:
    base, cur = _sides(spark, root, batch_id)
    return drift.feature_drift_report(base, cur.select("customer_id", *ACCOUNT_COLUMNS))


def prediction_shift(spark: SparkSession, root: str, batch_id: str = DEFAULT_BATCH) -> DataFrame:
    return drift.prediction_shift(_batch_predictions(spark, root, batch_id))


def drift_report(baseline: DataFrame, current: DataFrame, predictions: DataFrame) -> DataFrame:
    """Validate the three inputs, then the feature drift rows followed by the prediction rows."""
    validation.require_passed(validation.validate_training(baseline), "baseline")
    validation.require_passed(validation.validate_scoring_input(current), "current batch")
    if predictions.isEmpty():
        raise validation.ValidationError("predictions failed validation: non_empty (observed: 0)")
    features = drift.feature_drift_report(baseline, current.select(
        *[c for c in current.columns if c in ("customer_id",) + ACCOUNT_COLUMNS]))
    return features.unionByName(drift.prediction_shift(predictions))


def monitor_drift(spark: SparkSession, root: str, batch_id: str = DEFAULT_BATCH, out: str | None = None) -> DataFrame:
    """Write the drift report, the batch's 25-bin score distribution and the summary; return the report."""
    base, cur = _sides(spark, root, batch_id)
    preds = _batch_predictions(spark, root, batch_id)
    report = drift_report(base, cur, preds)
    out = out or work_dir(spark, "monitoring")
    write_table(report, f"{out}/drift_report")
    stored = spark.read.parquet(f"{out}/drift_report")
    write_table(reports.score_histogram(preds), f"{out}/score_distribution")
    summary = drift.drift_summary(stored, base.count(), cur.count())
    write_json_record(summary, f"{out}/summary")
    return stored


def _report(spark: SparkSession, root: str, batch_id: str):
    base, cur = _sides(spark, root, batch_id)
    return base, cur, drift_report(base, cur, _batch_predictions(spark, root, batch_id))


def drift_summary(spark: SparkSession, root: str, batch_id: str = DEFAULT_BATCH) -> DataFrame:
    base, cur, report = _report(spark, root, batch_id)
    return drift.drift_summary(report, base.count(), cur.count())


def top_drift(spark: SparkSession, root: str, batch_id: str = DEFAULT_BATCH) -> DataFrame:
    return drift.top_drift(_report(spark, root, batch_id)[2])


def drift_by_batch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    batches = t.scoring_batches().select("batch_id", *ACCOUNT_COLUMNS)
    return drift.drift_by_batch(t.accounts(), batches)


def drift_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per account column, the PSI of each batch in snapshot order and its change from the previous batch."""
    t = Tables(spark, root)
    uploads = t.scoring_batches()
    per_batch = drift.drift_by_batch(t.accounts(), uploads.select("batch_id", *ACCOUNT_COLUMNS))
    snapshots = uploads.groupBy("batch_id").agg(F.min("as_of").alias("as_of"))
    # One row per (batch, column): the window holds one row per batch.
    w = Window.partitionBy("feature").orderBy(F.asc_nulls_last("as_of"), "batch_id")
    joined = per_batch.join(snapshots, ["batch_id"], "left")
    return joined.select("feature", "batch_id", "as_of", "psi_score", "drift_severity",
                         F.lag("batch_id").over(w).alias("previous_batch_id"),
                         (F.col("psi_score") - F.lag("psi_score").over(w)).alias("psi_change"))


# Reference SQL (DuckDB) of the jobs above, for batch wk-2026-48; the tests
# compare each job with it.

_NUMERIC = ("account_age_months", "monthly_spend", "product_usage_score", "support_ticket_count",
            "avg_response_time_hours", "avg_resolution_time_hours", "satisfaction_score", "failed_interactions",
            "previous_escalations", "renewal_due_days", "severity_low_count", "severity_medium_count",
            "severity_high_count", "severity_critical_count")
_CATEGORICAL = ("contract_type", "region", "customer_segment", "renewal_status")
_CURRENT = "(SELECT * FROM scoring_batches WHERE batch_id = 'wk-2026-48')"


def _long_numeric(source: str, keys: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT {keys}'{c}' AS feature, {c}::DOUBLE AS x FROM {source} WHERE isfinite({c}::DOUBLE)"
        for c in _NUMERIC)


def _long_categorical(source: str, keys: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT {keys}'{c}' AS feature, coalesce({c}, 'missing') AS category FROM {source}" for c in _CATEGORICAL)


_EDGES = f"""
q AS (SELECT feature, count(*) AS n, min(x) AS mn, max(x) AS mx, count(DISTINCT x) AS nd,
             list_sort(list_distinct(quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])))
               AS qs
      FROM ({_long_numeric('risk_accounts')}) GROUP BY feature),
e AS (SELECT feature, n, nd, len(qs) < 3 AS fallback,
             CASE WHEN len(qs) >= 3 THEN qs
                  ELSE list_transform(range(least(10, nd)), lambda i: mn + i * ((mx - mn) / least(10, nd))) || [mx]
             END AS edges
      FROM q),
inner_edges AS (SELECT feature, n, nd, fallback, edges, edges[2:len(edges) - 1] AS inner_e FROM e)"""

QUANTILE_BIN_EDGES_SQL = f"""
WITH {_EDGES}
SELECT feature, ['-inf'::DOUBLE] || inner_e || ['inf'::DOUBLE] AS edges, fallback
FROM inner_edges WHERE nd >= 2"""


def _numeric_psi_sql(current: str, keys: str = "", key_cols: tuple = ()) -> str:
    kc = "".join(f"{k}, " for k in key_cols)
    join_keys = "".join(f" AND c.{k} = g.{k}" for k in key_cols)
    return f"""
WITH {_EDGES},
bins AS (SELECT feature, b FROM inner_edges, range(len(inner_e) + 1) t(b)),
bb AS (SELECT v.feature, len(list_filter(ie.inner_e, lambda x_e: x_e < v.x)) AS b, count(*) AS k
       FROM ({_long_numeric('risk_accounts')}) v JOIN inner_edges ie USING (feature) GROUP BY ALL),
cv AS (SELECT {keys}v.feature, len(list_filter(ie.inner_e, lambda x_e: x_e < v.x)) AS b
       FROM ({_long_numeric(current, kc)}) v JOIN inner_edges ie USING (feature)),
cc AS (SELECT {kc}feature, b, count(*) AS k FROM cv GROUP BY ALL),
cn AS (SELECT {kc}feature, count(*) AS n FROM cv GROUP BY ALL),
groups AS (SELECT DISTINCT {kc}1 AS one FROM {current}),
g AS (SELECT {kc}bins.feature, bins.b FROM groups, bins),
t AS (SELECT {''.join(f'g.{k}, ' for k in key_cols)}g.feature, g.b,
             least(greatest(coalesce(bb.k, 0) / ie.n::DOUBLE, 1e-6), 1.0) AS bs,
             least(greatest(coalesce(c.k, 0) / nullif(cn.n, 0)::DOUBLE, 1e-6), 1.0) AS cs,
             cn.n AS cur_n, ie.nd
      FROM g JOIN inner_edges ie ON ie.feature = g.feature
      LEFT JOIN bb ON bb.feature = g.feature AND bb.b = g.b
      LEFT JOIN cc c ON c.feature = g.feature AND c.b = g.b{join_keys}
      LEFT JOIN cn ON cn.feature = g.feature{join_keys.replace('c.', 'cn.')})
SELECT {''.join(f'{k}, ' for k in key_cols)}feature,
       CASE WHEN max(nd) < 2 OR coalesce(max(cur_n), 0) = 0 THEN 0.0 ELSE sum((cs - bs) * ln(cs / bs)) END
         AS psi_score
FROM t GROUP BY ALL"""


NUMERIC_PSI_SQL = _numeric_psi_sql(_CURRENT)


def _categorical_psi_sql(current: str, key_cols: tuple = ()) -> str:
    kc = "".join(f"{k}, " for k in key_cols)
    on = "".join(f" AND c.{k} = k.{k}" for k in key_cols)
    return f"""
WITH b AS (SELECT feature, category, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS s
           FROM ({_long_categorical('risk_accounts')}) GROUP BY feature, category),
c AS (SELECT {kc}feature, category,
             count(*) / sum(count(*)) OVER (PARTITION BY {kc}feature) AS s
      FROM ({_long_categorical(current, kc)}) GROUP BY {kc}feature, category),
k AS (SELECT DISTINCT {kc}feature FROM c),
pairs AS (SELECT {''.join(f'k.{x}, ' for x in key_cols)}k.feature, b.category FROM k JOIN b ON b.feature = k.feature
          UNION SELECT {kc}feature, category FROM c),
j AS (SELECT {''.join(f'p.{x}, ' for x in key_cols)}p.feature, p.category,
             least(greatest(coalesce(b.s, 1e-6), 1e-6), 1.0) AS bs,
             least(greatest(coalesce(c.s, 1e-6), 1e-6), 1.0) AS cs,
             coalesce(b.s, 0.0) AS ref, coalesce(c.s, 0.0) AS cur
      FROM pairs p LEFT JOIN b ON b.feature = p.feature AND b.category = p.category
      LEFT JOIN c ON c.feature = p.feature AND c.category = p.category{on.replace('k.', 'p.')})"""


CATEGORICAL_PSI_SQL = _categorical_psi_sql(_CURRENT) + """
SELECT feature, sum((cs - bs) * ln(cs / bs) ORDER BY category) AS psi_score FROM j GROUP BY feature"""

CATEGORY_SHIFT_SQL = _categorical_psi_sql(_CURRENT) + """,
psi AS (SELECT feature, sum((cs - bs) * ln(cs / bs) ORDER BY category) AS psi_score FROM j GROUP BY feature)
SELECT feature, category, ref AS reference_value, cur AS current_value, cur - ref AS absolute_change, psi_score
FROM j JOIN psi USING (feature)"""

MEAN_SHIFT_SQL = f"""
WITH b AS (SELECT feature, avg(x) AS r FROM ({_long_numeric('risk_accounts')}) GROUP BY feature),
c AS (SELECT feature, avg(x) AS v FROM ({_long_numeric(_CURRENT)}) GROUP BY feature),
f AS (SELECT unnest({list(_NUMERIC)}) AS feature)
SELECT f.feature, b.r AS reference_value, c.v AS current_value, c.v - b.r AS absolute_change,
       CASE WHEN b.r <> 0 THEN (c.v - b.r) / b.r END AS percent_change
FROM f LEFT JOIN b USING (feature) LEFT JOIN c USING (feature)"""

_SEVERITY = "CASE WHEN psi_score >= 0.25 THEN 'high' WHEN psi_score >= 0.10 THEN 'moderate' ELSE 'low' END"

FEATURE_DRIFT_REPORT_SQL = f"""
WITH m AS ({MEAN_SHIFT_SQL}), np AS ({NUMERIC_PSI_SQL}), cs AS ({CATEGORY_SHIFT_SQL}),
r AS (SELECT 'numeric_mean_and_psi' AS metric_type, m.feature, NULL::VARCHAR AS category, reference_value,
             current_value, absolute_change, percent_change, np.psi_score FROM m JOIN np USING (feature)
      UNION ALL SELECT DISTINCT 'categorical_psi', feature, NULL, NULL, NULL, NULL, NULL, psi_score FROM cs
      UNION ALL SELECT 'category_distribution_change', feature, category, reference_value, current_value,
                       absolute_change, NULL, psi_score FROM cs)
SELECT *, {_SEVERITY} AS drift_severity, NULL::VARCHAR AS notes FROM r"""

_CURRENT_SCORES = """(SELECT s.* FROM risk_scores s JOIN (
    SELECT batch_id, scoring_run FROM (SELECT batch_id, scoring_run, row_number() OVER (PARTITION BY batch_id
        ORDER BY max(scored_at) DESC, scoring_run DESC) AS rn FROM risk_scores GROUP BY batch_id, scoring_run)
    WHERE rn = 1) l USING (batch_id, scoring_run) WHERE s.batch_id = 'wk-2026-48')"""

PREDICTION_SHIFT_SQL = f"""
WITH p AS (SELECT risk_probability, CASE WHEN risk_probability >= 0.65 THEN 'high'
                  WHEN risk_probability >= 0.35 THEN 'medium' ELSE 'low' END AS band FROM {_CURRENT_SCORES})
SELECT 'prediction_distribution_shift' AS metric_type, 'risk_probability' AS feature, 'mean' AS category,
       NULL::DOUBLE AS reference_value, avg(risk_probability) AS current_value, NULL::DOUBLE AS absolute_change,
       NULL::DOUBLE AS percent_change, NULL::DOUBLE AS psi_score, 'low' AS drift_severity,
       'Prediction-only summary. Review trend over time when historical scoring batches exist.' AS notes FROM p
UNION ALL
SELECT 'prediction_category_share', 'risk_category', b.band, NULL, count(p.band) / (SELECT count(*) FROM p)::DOUBLE,
       NULL, NULL, NULL, 'low', 'Prediction category share for the current scoring batch.'
FROM (VALUES ('low'), ('medium'), ('high')) b(band) LEFT JOIN p ON p.band = b.band GROUP BY b.band"""

MONITOR_DRIFT_SQL = f"SELECT * FROM ({FEATURE_DRIFT_REPORT_SQL}) UNION ALL SELECT * FROM ({PREDICTION_SHIFT_SQL})"

DRIFT_SUMMARY_SQL = f"""
WITH r AS ({MONITOR_DRIFT_SQL})
SELECT (SELECT count(*) FROM risk_accounts) AS reference_rows, (SELECT count(*) FROM {_CURRENT}) AS current_rows,
       coalesce(max(psi_score), 0.0) AS max_psi,
       CASE WHEN coalesce(max(psi_score), 0.0) >= 0.25 THEN 'high' WHEN coalesce(max(psi_score), 0.0) >= 0.10
            THEN 'moderate' ELSE 'low' END AS overall_status,
       coalesce(list_sort(list_distinct(list(feature) FILTER (WHERE drift_severity = 'high'))), [])
         AS high_features,
       coalesce(list_sort(list_distinct(list(feature) FILTER (WHERE drift_severity = 'moderate'))), [])
         AS moderate_features,
       count(*) FILTER (WHERE drift_severity = 'high') AS high_rows
FROM r"""

TOP_DRIFT_SQL = f"""
WITH r AS ({MONITOR_DRIFT_SQL}),
k AS (SELECT *, row_number() OVER (ORDER BY psi_score DESC, metric_type, feature, category NULLS FIRST) AS rank
      FROM r WHERE psi_score IS NOT NULL)
SELECT rank::INTEGER AS rank, metric_type, feature, category, reference_value, current_value, absolute_change,
       percent_change, psi_score, drift_severity, notes FROM k WHERE rank <= 10"""

DRIFT_BY_BATCH_SQL = f"""
WITH np AS ({_numeric_psi_sql('scoring_batches', 'v.batch_id, ', ('batch_id',))}),
cp AS ({_categorical_psi_sql('scoring_batches', ('batch_id',))}
      SELECT batch_id, feature, sum((cs - bs) * ln(cs / bs)) AS psi_score FROM j GROUP BY ALL),
n AS (SELECT batch_id, count(*) AS current_rows FROM scoring_batches GROUP BY batch_id),
allf AS (SELECT batch_id, current_rows, f.feature, f.kind FROM n,
         (SELECT unnest({list(_NUMERIC)}) AS feature, 'numeric' AS kind
          UNION ALL SELECT unnest({list(_CATEGORICAL)}), 'categorical') f),
p AS (SELECT batch_id, feature, psi_score FROM np UNION ALL SELECT batch_id, feature, psi_score FROM cp)
SELECT a.batch_id, a.feature, a.kind, a.current_rows, coalesce(p.psi_score, 0.0) AS psi_score,
       CASE WHEN coalesce(p.psi_score, 0.0) >= 0.25 THEN 'high' WHEN coalesce(p.psi_score, 0.0) >= 0.10
            THEN 'moderate' ELSE 'low' END AS drift_severity
FROM allf a LEFT JOIN p USING (batch_id, feature)"""

DRIFT_TREND_SQL = f"""
WITH d AS ({DRIFT_BY_BATCH_SQL}),
a AS (SELECT batch_id, min(as_of) AS as_of FROM scoring_batches GROUP BY batch_id),
j AS (SELECT d.*, a.as_of FROM d LEFT JOIN a USING (batch_id))
SELECT feature, batch_id, as_of, psi_score, drift_severity, lag(batch_id) OVER w AS previous_batch_id,
       psi_score - lag(psi_score) OVER w AS psi_change
FROM j WINDOW w AS (PARTITION BY feature ORDER BY as_of NULLS LAST, batch_id)"""

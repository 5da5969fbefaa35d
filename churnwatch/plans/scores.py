"""Jobs over stored scores (risk_scores): bands, actions, current runs and per-batch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwatch.columns import NUMERIC_COLUMNS
from churnwatch.operators import monitoring, reports
from churnwatch.session import work_dir
from churnwatch.sources.sinks import write_partitions
from churnwatch.sources.tables import Tables


def _current(spark: SparkSession, root: str) -> DataFrame:
    return reports.current_batch_scores(Tables(spark, root).risk_scores())


def risk_band(spark: SparkSession, root: str, medium: float = 0.35, high: float = 0.65) -> DataFrame:
    return reports.risk_band(Tables(spark, root).risk_scores(), medium, high)


def recommended_action(spark: SparkSession, root: str, medium: float = 0.35, high: float = 0.65) -> DataFrame:
    return reports.recommended_action(Tables(spark, root).risk_scores(), medium, high)


def current_batch_scores(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The latest run's rows of every batch, written so that a batch's newer run replaces its older rows."""
    path = path or f"{work_dir(spark, 'current_scores')}/scores"
    current = _current(spark, root)
    write_partitions(current, path, "batch_id")
    stored = spark.read.parquet(path)
    return stored.select(*Tables(spark, root).risk_scores().columns)


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.portfolio_summary(_current(spark, root))


def band_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.band_distribution(_current(spark, root))


def top_risk_accounts(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    return reports.top_risk_accounts(_current(spark, root), k)


def action_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.action_summary(_current(spark, root))


def score_histogram(spark: SparkSession, root: str, bins: int = 25) -> DataFrame:
    return reports.score_histogram(_current(spark, root), bins)


def prediction_trend(spark: SparkSession, root: str) -> DataFrame:
    """How mean churn probability and the high-risk share move from one scored batch to the next."""
    return reports.prediction_trend(_current(spark, root), Tables(spark, root).scoring_batches())


def risk_escalations(spark: SparkSession, root: str, medium: float = 0.35, high: float = 0.65) -> DataFrame:
    """Accounts whose risk band rose since the last batch that scored them."""
    return monitoring.risk_escalations(_current(spark, root), Tables(spark, root).scoring_batches(), medium, high)


def monitor_model_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per scored batch, how well its scores agree with the known outcomes of its accounts."""
    t = Tables(spark, root)
    return monitoring.model_quality(_current(spark, root), t.accounts(), t.scoring_batches())


def concept_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per upload batch, whether account measures still relate to churn as in the training accounts.

    Feature drift alone can't tell: a column may keep its values and lose its meaning.
    """
    t = Tables(spark, root)
    return monitoring.concept_drift(t.accounts(), t.scoring_batches())


# Reference SQL (DuckDB) of the jobs above; the tests compare each job with it.

_BAND = ("CASE WHEN risk_probability >= 0.65 THEN 'high' WHEN risk_probability >= 0.35 THEN 'medium' "
         "ELSE 'low' END")
_ACTION = ("CASE {b} WHEN 'low' THEN 'monitor normally' WHEN 'medium' THEN 'proactive follow-up' "
           "ELSE 'urgent retention/escalation review' END").format(b=_BAND)

RISK_BAND_SQL = f"""
SELECT scoring_run, batch_id, customer_id, risk_probability, {_BAND} AS risk_category FROM risk_scores"""

RECOMMENDED_ACTION_SQL = f"""
SELECT scoring_run, batch_id, customer_id, risk_probability, {_BAND} AS risk_category,
       {_ACTION} AS recommended_action FROM risk_scores"""

CURRENT_BATCH_SCORES_SQL = """
WITH runs AS (SELECT batch_id, scoring_run, max(scored_at) AS last_at FROM risk_scores GROUP BY batch_id, scoring_run),
latest AS (SELECT batch_id, scoring_run FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY last_at DESC, scoring_run DESC) AS rn FROM runs)
  WHERE rn = 1)
SELECT s.scoring_run, s.batch_id, s.customer_id, s.risk_probability, s.model_version, s.scored_at
FROM risk_scores s JOIN latest l ON s.batch_id = l.batch_id AND s.scoring_run = l.scoring_run"""

PORTFOLIO_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_BATCH_SCORES_SQL})
SELECT batch_id, count(*) AS accounts_scored, count(*) FILTER (WHERE risk_probability >= 0.65) AS high_risk_accounts,
       avg(risk_probability) AS mean_probability
FROM cur GROUP BY batch_id"""

BAND_DISTRIBUTION_SQL = f"""
WITH cur AS ({CURRENT_BATCH_SCORES_SQL}),
banded AS (SELECT batch_id, {_BAND} AS risk_category FROM cur),
grid AS (SELECT DISTINCT batch_id, b.risk_category FROM cur,
         (VALUES ('low'), ('medium'), ('high')) b(risk_category)),
tot AS (SELECT batch_id, count(*) AS n FROM cur GROUP BY batch_id)
SELECT g.batch_id, g.risk_category, count(x.batch_id) AS accounts, count(x.batch_id) / max(t.n)::DOUBLE AS share
FROM grid g JOIN tot t ON g.batch_id = t.batch_id
LEFT JOIN banded x ON x.batch_id = g.batch_id AND x.risk_category = g.risk_category
GROUP BY g.batch_id, g.risk_category"""

TOP_RISK_ACCOUNTS_SQL = f"""
WITH cur AS ({CURRENT_BATCH_SCORES_SQL}),
ranked AS (SELECT batch_id, customer_id, risk_probability,
                  row_number() OVER (PARTITION BY batch_id ORDER BY risk_probability DESC, customer_id) AS rank
           FROM cur)
SELECT batch_id, rank::INTEGER AS rank, customer_id, risk_probability, {_BAND} AS risk_category,
       {_ACTION} AS recommended_action
FROM ranked WHERE rank <= 25"""

ACTION_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_BATCH_SCORES_SQL})
SELECT batch_id, {_BAND} AS risk_category, {_ACTION} AS recommended_action, count(*) AS accounts
FROM cur GROUP BY ALL"""

SCORE_HISTOGRAM_SQL = f"""
WITH cur AS ({CURRENT_BATCH_SCORES_SQL}),
r AS (SELECT batch_id, min(risk_probability) AS mn, max(risk_probability) AS mx FROM cur GROUP BY batch_id),
e AS (SELECT batch_id, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM r),
b AS (SELECT batch_id, i AS bin, lo + i * ((hi - lo) / 25) AS lower, lo + (i + 1) * ((hi - lo) / 25) AS upper, hi
      FROM e, range(25) t(i))
SELECT b.batch_id, b.bin::INTEGER AS bin, b.lower, b.upper, count(c.risk_probability) AS rows
FROM b LEFT JOIN cur c ON c.batch_id = b.batch_id AND c.risk_probability >= b.lower
     AND (c.risk_probability < b.upper OR (b.bin = 24 AND c.risk_probability <= b.hi))
GROUP BY b.batch_id, b.bin, b.lower, b.upper"""

PREDICTION_TREND_SQL = f"""
WITH cur AS ({CURRENT_BATCH_SCORES_SQL}),
s AS (SELECT batch_id, count(*) AS accounts, avg(risk_probability) AS mean_probability,
             count(*) FILTER (WHERE risk_probability >= 0.65) / count(*)::DOUBLE AS high_risk_share
      FROM cur GROUP BY batch_id),
a AS (SELECT batch_id, min(as_of) AS as_of FROM scoring_batches GROUP BY batch_id),
j AS (SELECT s.*, a.as_of FROM s LEFT JOIN a USING (batch_id))
SELECT batch_id, as_of, accounts, mean_probability, high_risk_share,
       lag(batch_id) OVER w AS previous_batch_id,
       mean_probability - lag(mean_probability) OVER w AS mean_probability_change,
       high_risk_share - lag(high_risk_share) OVER w AS high_risk_share_change
FROM j WINDOW w AS (ORDER BY as_of NULLS LAST, batch_id)"""

_SNAPSHOTS = "(SELECT batch_id, max(as_of) AS as_of FROM scoring_batches GROUP BY batch_id)"

RISK_ESCALATIONS_SQL = f"""
WITH known AS (
  SELECT batch_id, customer_id, as_of, max(risk_probability) AS p
  FROM ({CURRENT_BATCH_SCORES_SQL}) JOIN {_SNAPSHOTS} USING (batch_id)
  WHERE NOT starts_with(customer_id, 'UPLOAD-') GROUP BY ALL),
levels AS (SELECT *, CASE WHEN p >= 0.65 THEN 2 WHEN p >= 0.35 THEN 1 ELSE 0 END AS level FROM known),
pairs AS (
  SELECT *, lag(batch_id) OVER w AS before_id, lag(p) OVER w AS before_p, lag(level) OVER w AS before_level
  FROM levels WINDOW w AS (PARTITION BY customer_id ORDER BY as_of, batch_id))
SELECT batch_id, customer_id, as_of, before_id AS previous_batch_id, before_p AS previous_probability, p AS risk_probability,
       ['low', 'medium', 'high'][before_level + 1] AS previous_category, ['low', 'medium', 'high'][level + 1] AS risk_category,
       CASE level WHEN 2 THEN 'urgent retention/escalation review' ELSE 'proactive follow-up' END AS recommended_action
FROM pairs WHERE level > before_level"""

MONITOR_MODEL_QUALITY_SQL = f"""
WITH outcomes AS (
  SELECT customer_id, min(risk_label) AS label, min(risk_label) <> max(risk_label) AS disputed
  FROM risk_accounts GROUP BY customer_id),
rows AS (
  SELECT batch_id, risk_probability AS p, disputed, CASE WHEN NOT disputed THEN label END AS label
  FROM ({CURRENT_BATCH_SCORES_SQL}) LEFT JOIN outcomes USING (customer_id)),
ranks AS (
  SELECT *, CASE WHEN label IS NOT NULL THEN rank() OVER w + (count(*) OVER (PARTITION BY batch_id, label IS NULL, p) - 1) / 2.0 END AS r
  FROM rows WINDOW w AS (PARTITION BY batch_id, label IS NULL ORDER BY p)),
sums AS (
  SELECT batch_id, count(*) AS scored_rows, count(*) FILTER (WHERE disputed) AS disputed_rows, count(label) AS labelled_rows,
         avg(label) AS observed_rate, avg(p) FILTER (WHERE label IS NOT NULL) AS mean_probability,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg,
         count(*) FILTER (WHERE label = 1 AND p >= 0.65) AS tp, count(*) FILTER (WHERE label = 0 AND p >= 0.65) AS fp,
         sum(r) FILTER (WHERE label = 1) AS rank_sum
  FROM ranks GROUP BY batch_id),
rated AS (
  SELECT *, CASE WHEN labelled_rows > 0 THEN coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) END AS precision,
         CASE WHEN labelled_rows > 0 THEN coalesce(tp::DOUBLE / nullif(pos, 0), 0) END AS recall,
         CASE WHEN labelled_rows > 0 THEN coalesce(2.0::DOUBLE * tp / nullif(tp + fp + pos, 0), 0) END AS f1,
         (rank_sum - pos * (pos + 1) / 2.0) / nullif(pos * neg, 0)::DOUBLE AS roc_auc
  FROM sums LEFT JOIN {_SNAPSHOTS} USING (batch_id))
SELECT batch_id, as_of, scored_rows, disputed_rows, labelled_rows, observed_rate, mean_probability, precision, recall, f1, roc_auc,
       roc_auc - lag(roc_auc) OVER (ORDER BY as_of NULLS LAST, batch_id) AS roc_auc_change
FROM rated"""

_FINITE = "CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE END"
_PEARSON = """CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END"""

CONCEPT_DRIFT_SQL = f"""
WITH outcomes AS (SELECT customer_id, min(risk_label) AS y FROM risk_accounts GROUP BY customer_id
                  HAVING min(risk_label) = max(risk_label)),
trained AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, {_FINITE.format(c=c)} AS x, risk_label AS y FROM risk_accounts" for c in NUMERIC_COLUMNS)}),
uploaded AS ({" UNION ALL ".join(f"SELECT batch_id, '{c}' AS feature, {_FINITE.format(c=c)} AS x, y FROM scoring_batches LEFT JOIN outcomes USING (customer_id)" for c in NUMERIC_COLUMNS)}),
t AS (SELECT feature, regr_count(y, x) AS m, {_PEARSON} AS r FROM trained GROUP BY feature),
b AS (SELECT batch_id, feature, regr_count(y, x) AS n, {_PEARSON} AS r FROM uploaded GROUP BY batch_id, feature)
SELECT batch_id, feature, n AS labelled_rows, t.r AS training_correlation, b.r AS batch_correlation,
       b.r - t.r AS correlation_change,
       CASE WHEN n > 3 AND m > 3 AND abs(b.r) < 1 AND abs(t.r) < 1
            THEN (atanh(b.r) - atanh(t.r)) / sqrt(1.0::DOUBLE / (n::BIGINT - 3) + 1.0::DOUBLE / (m::BIGINT - 3)) END AS z_score
FROM b JOIN t USING (feature)"""

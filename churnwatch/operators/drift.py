"""Drift of account columns between a baseline (training accounts) and current rows.

Numeric columns: decile edges fitted on the baseline, right-closed bins, PSI
of the bin shares.  Categorical columns: PSI of category shares with nulls as
'missing'.  Only the bin edges are kept on the driver; a column may have any
number of categories, so their shares stay in tables.  Current rows are binned with
literal expressions and counted in one aggregate per group (batch), so there is
no join against the row data and a hot batch is combined map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnwatch.columns import CATEGORICAL_COLUMNS, ID, LABEL, NUMERIC_COLUMNS
from churnwatch.functions import finite_or_null, sql_double
from churnwatch.operators.quantiles import DEFAULT_ACCURACY, approx_quantiles, exact_quantiles
from churnwatch.session import work_dir

DECILES = [i / 10 for i in range(11)]
FLOOR = 1e-6
MISSING = "missing"

REPORT_SCHEMA = ("metric_type string, feature string, category string, reference_value double, "
                 "current_value double, absolute_change double, percent_change double, psi_score double, "
                 "drift_severity string, notes string")
REPORT_COLUMNS = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]


def severity_expr(psi: Column) -> Column:
    """high when psi >= 0.25, moderate when >= 0.10, else low."""
    return (F.when(psi >= F.lit(0.25), F.lit("high"))
            .when(psi >= F.lit(0.10), F.lit("moderate"))
            .otherwise(F.lit("low")))


def _psi_term_col(c: Column, b: Column) -> Column:
    c = F.least(F.greatest(c, F.lit(FLOOR)), F.lit(1.0))
    b = F.least(F.greatest(b, F.lit(FLOOR)), F.lit(1.0))
    return (c - b) * F.log(c / b)


def split_columns(baseline: DataFrame, current: DataFrame, exclude=(ID, LABEL)):
    """Columns in both inputs except id and label: numeric when numeric on both sides, else categorical."""
    btypes = {f.name: f.dataType for f in baseline.schema.fields}
    ctypes = {f.name: f.dataType for f in current.schema.fields}
    common = [c for c in baseline.columns if c in ctypes and c not in exclude]
    numeric = [c for c in common if isinstance(btypes[c], NumericType) and isinstance(ctypes[c], NumericType)]
    categorical = [c for c in common if c not in numeric]
    return numeric, categorical


@dataclass
class NumericEdges:
    """Bin edges of one numeric column fitted on the baseline."""

    feature: str
    inner: list  # edges between bins; the outer ones are -inf and +inf
    fallback: bool
    base_counts: list  # baseline rows per bin
    base_n: int
    distinct: int  # 0, 1 or "at least 2" (2) is all that matters for PSI

    @property
    def edges(self) -> list:
        return [float("-inf")] + list(self.inner) + [float("inf")]

    @property
    def usable(self) -> bool:
        return self.base_n > 0 and self.distinct >= 2

    def clean_sql(self) -> str:
        """The column as a double, null when missing, NaN or infinite."""
        x = f"CAST(`{self.feature}` AS DOUBLE)"
        return f"CASE WHEN isnan({x}) OR abs({x}) = double('inf') THEN NULL ELSE {x} END"

    def bin_of_sql(self, x: str) -> str:
        """Right-closed bin index of a cleaned value: the number of inner edges strictly below it."""
        terms = " + ".join(f"CASE WHEN {x} > {sql_double(e)} THEN 1 ELSE 0 END" for e in self.inner) or "0"
        return f"CASE WHEN {x} IS NULL THEN NULL ELSE {terms} END"


def fit_numeric_edges(baseline: DataFrame, columns=NUMERIC_COLUMNS, exact: bool = True,
                      accuracy: int = DEFAULT_ACCURACY) -> dict[str, NumericEdges]:
    """Decile edges per column (distinct values ascending); equal-width edges when fewer than 3 distinct."""
    columns = list(columns)
    if exact:
        stats = exact_quantiles(baseline, columns, DECILES)
    else:
        stats = approx_quantiles(baseline, columns, DECILES, accuracy)
    fallback_cols = []
    edges = {}
    for c in columns:
        s = stats[c]
        if not s["n"]:
            edges[c] = (None, False)
            continue
        uniq = sorted(set(float(v) for v in s["q"]))
        if len(uniq) >= 3:
            edges[c] = (uniq, False)
        else:
            fallback_cols.append(c)
    if fallback_cols:
        data = baseline.select(*[finite_or_null(F.col(c).cast("double")).alias(c) for c in fallback_cols])
        distinct = data.agg(*[F.count_distinct(c).alias(c) for c in fallback_cols]).collect()[0]
        for c in fallback_cols:
            lo, hi = float(stats[c]["min"]), float(stats[c]["max"])
            m = min(10, int(distinct[c]))
            if m < 1 or lo == hi:
                edges[c] = ([lo, hi], True)
                continue
            step = (hi - lo) / m
            edges[c] = ([lo + i * step for i in range(m)] + [hi], True)
    out = {}
    bins = {}
    for c in columns:
        e, fb = edges[c]
        inner = e[1:-1] if e else []
        bins[c] = inner
    # Baseline rows per bin, one long-format pass over all columns.
    provisional = {c: NumericEdges(c, bins[c], edges[c][1], [], stats[c]["n"] or 0, 0) for c in columns}
    found = {}
    for r in long_counts(baseline, provisional, [], []).where(F.col("key").isNotNull()).collect():
        found[(r["feature"], int(r["key"]))] = r["rows"]
    for c in columns:
        counts = [found.get((c, j), 0) for j in range(len(bins[c]) + 1)]
        s = stats[c]
        distinct = 0 if not s["n"] else (1 if s["min"] == s["max"] else 2)
        out[c] = NumericEdges(c, bins[c], edges[c][1], counts, s["n"] or 0, distinct)
    return out


def edges_table(spark: SparkSession, edges: dict[str, NumericEdges]) -> DataFrame:
    rows = [(c, e.edges, e.fallback) for c, e in edges.items() if e.usable]
    return spark.createDataFrame(rows, "feature string, edges array<double>, fallback boolean")


_SHARES = "feature string, key string, b double"


def numeric_shares(spark: SparkSession, edges: dict[str, NumericEdges]) -> DataFrame:
    """The baseline's share of every bin of the usable columns."""
    bins = [(c, str(j), n / e.base_n) for c, e in edges.items() if e.usable for j, n in enumerate(e.base_counts)]
    return spark.createDataFrame(bins, _SHARES)


def numeric_psi(current: DataFrame, edges: dict[str, NumericEdges]) -> DataFrame:
    """(feature, psi_score) for every numeric column; 0 when the baseline or current side has too few values."""
    psi = psi_from_long_counts(long_counts(current, edges, [], []), edges, numeric_shares(current.sparkSession, edges), [])
    names = current.sparkSession.createDataFrame([(c,) for c in edges], "feature string")
    # One row per numeric column on both sides.
    return (names.join(F.broadcast(psi), ["feature"], "left")
            .select("feature", F.coalesce(F.col("psi_score"), F.lit(0.0)).alias("psi_score")))


def category_counts(df: DataFrame, columns, group_cols=()) -> DataFrame:
    """(group..., feature, category, rows) with null as 'missing', compared exactly."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                         F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias("category"))
                                for c in columns]))
    return (df.select(*group_cols, stack.alias("kv")).select(*group_cols, "kv.feature", "kv.category")
            .groupBy(*group_cols, "feature", "category").agg(F.count(F.lit(1)).alias("rows")))


def _shares(df: DataFrame, columns, name: str) -> DataFrame:
    # Every row has exactly one category per column, missing values included.
    return category_counts(df, columns).select("feature", "category", (F.col("rows") / F.lit(df.count())).alias(name))


def _sum_terms(term: Column) -> Column:
    """The sum of PSI terms, which is the same in whatever order they are added."""
    return F.sum(term.cast("decimal(28,22)")).cast("double")


def category_shift(baseline: DataFrame, current: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Per (feature, category) on either side: both shares (0.0 where absent), change and the feature's PSI."""
    base = _shares(baseline, columns, "b")
    cur = _shares(current, columns, "c")
    both = base.join(cur, ["feature", "category"], "full_outer")
    b = F.coalesce(F.col("b"), F.lit(0.0))
    c = F.coalesce(F.col("c"), F.lit(0.0))
    term = _psi_term_col(F.coalesce(F.col("c"), F.lit(FLOOR)), F.coalesce(F.col("b"), F.lit(FLOOR)))
    rows = both.select("feature", "category", b.alias("reference_value"), c.alias("current_value"),
                       (c - b).alias("absolute_change"), term.alias("_term"))
    psi = rows.groupBy("feature").agg(_sum_terms(F.col("_term")).alias("psi_score"))
    return rows.join(psi, ["feature"]).drop("_term")


def categorical_psi(baseline: DataFrame, current: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    shift = category_shift(baseline, current, columns)
    return shift.groupBy("feature").agg(F.first("psi_score").alias("psi_score"))


def mean_shift(baseline: DataFrame, current: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Means of finite non-null values on both sides, their difference and the relative change."""
    def means(df):
        return df.agg(*[F.avg(finite_or_null(F.col(c).cast("double"))).alias(c) for c in columns])
    spark = baseline.sparkSession
    b = means(baseline).collect()[0]
    cur = means(current)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(b[c]).cast("double").alias("reference_value"),
                              F.col(c).alias("current_value")) for c in columns])
    out = cur.select(F.inline(rows))
    change = F.col("current_value") - F.col("reference_value")
    pct = F.when((F.col("reference_value") != 0), F.try_divide(change, F.col("reference_value")))
    del spark
    return out.select("feature", "reference_value", "current_value", change.alias("absolute_change"),
                      pct.alias("percent_change"))


def feature_drift_report(baseline: DataFrame, current: DataFrame, exact: bool = True) -> DataFrame:
    """Numeric mean-and-PSI rows, categorical PSI rows and category share rows in one table."""
    numeric, categorical = split_columns(baseline, current)
    parts = []
    if numeric:
        edges = fit_numeric_edges(baseline, numeric, exact=exact)
        psi = numeric_psi(current, edges)
        means = mean_shift(baseline, current, numeric)
        num = means.join(psi, ["feature"]).select(
            F.lit("numeric_mean_and_psi").alias("metric_type"), "feature", F.lit(None).cast("string").alias("category"),
            "reference_value", "current_value", "absolute_change", "percent_change", "psi_score")
        parts.append(num)
    if categorical:
        shift = category_shift(baseline, current, categorical)
        cat_psi = shift.groupBy("feature").agg(F.first("psi_score").alias("psi_score")).select(
            F.lit("categorical_psi").alias("metric_type"), "feature", F.lit(None).cast("string").alias("category"),
            *[F.lit(None).cast("double").alias(x) for x in
              ("reference_value", "current_value", "absolute_change", "percent_change")],
            "psi_score")
        cat_rows = shift.select(F.lit("category_distribution_change").alias("metric_type"), "feature", "category",
                                "reference_value", "current_value", "absolute_change",
                                F.lit(None).cast("double").alias("percent_change"), "psi_score")
        parts += [cat_psi, cat_rows]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(*REPORT_COLUMNS[:8], severity_expr(F.col("psi_score")).alias("drift_severity"),
                         F.lit(None).cast("string").alias("notes"))


PREDICTION_NOTE = "Prediction-only summary. Review trend over time when historical scoring batches exist."
CATEGORY_NOTE = "Prediction category share for the current scoring batch."


def prediction_shift(predictions: DataFrame, band_col: str = "risk_category",
                     score: str = "risk_probability") -> DataFrame:
    """Mean probability and band shares of a batch's predictions, as drift report rows."""
    has_score = score in predictions.columns
    has_band = band_col in predictions.columns
    aggs = [F.count(F.lit(1)).alias("_n")]
    if has_score:
        aggs.append(F.avg(score).alias("_mean"))
    if has_band:
        aggs += [F.count_if(F.col(band_col) == F.lit(b)).alias(f"_{b}") for b in ("low", "medium", "high")]
    stats = predictions.agg(*aggs)
    rows = []
    if has_score:
        rows.append(F.struct(F.lit("prediction_distribution_shift").alias("metric_type"),
                             F.lit(score).alias("feature"), F.lit("mean").alias("category"),
                             F.col("_mean").alias("current_value"), F.lit(PREDICTION_NOTE).alias("notes")))
    if has_band:
        for b in ("low", "medium", "high"):
            share = F.when(F.col("_n") > 0, F.col(f"_{b}") / F.col("_n")).otherwise(F.lit(0.0))
            rows.append(F.struct(F.lit("prediction_category_share").alias("metric_type"),
                                 F.lit(band_col).alias("feature"), F.lit(b).alias("category"),
                                 share.alias("current_value"), F.lit(CATEGORY_NOTE).alias("notes")))
    out = stats.select(F.inline(F.array(*rows)))
    null = F.lit(None).cast("double")
    return out.select("metric_type", "feature", "category", null.alias("reference_value"),
                      F.col("current_value").cast("double").alias("current_value"),
                      null.alias("absolute_change"), null.alias("percent_change"), null.alias("psi_score"),
                      F.lit("low").alias("drift_severity"), "notes")


def drift_summary(report: DataFrame, reference_rows: int, current_rows: int) -> DataFrame:
    """Row counts, largest PSI, overall status, high and moderate features, and high rows."""
    agg = report.agg(
        F.coalesce(F.max("psi_score"), F.lit(0.0)).alias("max_psi"),
        F.array_sort(F.collect_set(F.when(F.col("drift_severity") == "high", F.col("feature")))).alias("high_features"),
        F.array_sort(F.collect_set(F.when(F.col("drift_severity") == "moderate", F.col("feature"))))
        .alias("moderate_features"),
        F.count_if(F.col("drift_severity") == "high").alias("high_rows"))
    return agg.select(F.lit(int(reference_rows)).cast("bigint").alias("reference_rows"),
                      F.lit(int(current_rows)).cast("bigint").alias("current_rows"),
                      "max_psi", severity_expr(F.col("max_psi")).alias("overall_status"),
                      "high_features", "moderate_features", "high_rows")


def top_drift(report: DataFrame, k: int = 10) -> DataFrame:
    """The k report rows with the largest PSI, ranked 1..k."""
    w = Window.orderBy(F.desc("psi_score"), F.asc("metric_type"), F.asc("feature"), F.asc_nulls_first("category"))
    # The report has a few rows per account column, so ranking it in one partition is cheap.
    ranked = report.where(F.col("psi_score").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(F.col("rank").cast("int").alias("rank"), *REPORT_COLUMNS)


def drift_by_batch(baseline: DataFrame, batches: DataFrame, batch_col: str = "batch_id",
                   exact: bool = True) -> DataFrame:
    """PSI of every account column for each batch against the baseline, with severity and batch size."""
    numeric, categorical = split_columns(baseline, batches.drop(batch_col))
    base = fit_drift_baseline(baseline, numeric, categorical, exact=exact)
    counts = long_counts(batches, base.edges, base.categorical, [batch_col])
    sizes = batches.groupBy(batch_col).agg(F.count(F.lit(1)).alias("current_rows"))
    return drift_rows(counts, base, [batch_col], sizes)


# Drift from long count tables: (group..., feature, key, rows), used for
# per-batch tracking in batch and streaming runs alike.

def long_keys(df: DataFrame, edges: dict[str, NumericEdges], categorical, group_cols) -> DataFrame:
    """One row per input row and account column: (group..., feature, kind, key); numeric keys are bin numbers.

    Values are cleaned and binned in plain projections first, so each value is
    tested once per edge, and the explode only moves finished keys.
    """
    names = list(edges)
    clean = df.select(*group_cols, *[F.expr(edges[c].clean_sql()).alias(f"_x{i}") for i, c in enumerate(names)],
                      *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(MISSING)).alias(f"_c{j}")
                        for j, c in enumerate(categorical)])
    binned = clean.select(*group_cols, *[F.expr(edges[c].bin_of_sql(f"_x{i}")).alias(f"_b{i}")
                                         for i, c in enumerate(names)],
                          *[f"_c{j}" for j in range(len(categorical))])
    items = [f"named_struct('feature', '{c}', 'kind', 'numeric', 'key', CAST(_b{i} AS STRING))"
             for i, c in enumerate(names)]
    items += [f"named_struct('feature', '{c}', 'kind', 'categorical', 'key', _c{j})" for j, c in enumerate(categorical)]
    return (binned.select(*group_cols, F.expr(f"explode(array({', '.join(items)}))").alias("kv"))
            .select(*group_cols, "kv.feature", "kv.kind", "kv.key"))


def long_counts(df: DataFrame, edges, categorical, group_cols) -> DataFrame:
    keys = long_keys(df, edges, categorical, group_cols)
    return keys.groupBy(*group_cols, "feature", "kind", "key").agg(F.count(F.lit(1)).alias("rows"))


@dataclass
class DriftBaseline:
    """Numeric edges, and the path of a table with the baseline's share of every (feature, key)."""

    edges: dict
    categorical: tuple
    path: str

    def shares(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_SHARES).parquet(self.path)


def fit_drift_baseline(baseline: DataFrame, numeric=NUMERIC_COLUMNS, categorical=CATEGORICAL_COLUMNS,
                       exact: bool = True) -> DriftBaseline:
    """Shares are written as a table, since a column may have any number of categories."""
    spark = baseline.sparkSession
    edges = fit_numeric_edges(baseline, numeric, exact=exact) if numeric else {}
    shares = numeric_shares(spark, edges)
    if categorical:
        shares = shares.unionAll(_shares(baseline, categorical, "b"))
    path = f"{work_dir(spark, 'drift_baseline')}/shares"
    shares.write.parquet(path)
    return DriftBaseline(edges, tuple(categorical), path)


def psi_from_long_counts(counts: DataFrame, edges: dict[str, NumericEdges], shares: DataFrame, group_cols) -> DataFrame:
    """(group..., feature, kind, psi_score) from long counts.

    PSI = K + sum over the group's keys of [term(c, b) - term(floor, b)], K the
    sum of term(floor, b) over the baseline's keys.
    """
    group_cols = list(group_cols)
    valid = counts.where(F.col("key").isNotNull())
    sizes = valid.groupBy(*group_cols, "feature").agg(F.sum("rows").alias("_n"))
    joined = valid.join(sizes, [*group_cols, "feature"]).join(shares, ["feature", "key"], "left")
    b, floor = F.col("b"), F.lit(FLOOR)
    share = F.col("rows") / F.col("_n")
    delta = F.when(b.isNull(), _psi_term_col(share, floor)).otherwise(_psi_term_col(share, b) - _psi_term_col(floor, b))
    sums = joined.groupBy(*group_cols, "feature", "kind").agg(_sum_terms(delta).alias("_delta"))
    absent = shares.groupBy("feature").agg(_sum_terms(_psi_term_col(floor, b)).alias("_absent"))
    unusable = [f for f, e in edges.items() if not e.usable]
    psi = F.when(F.col("feature").isin(unusable), F.lit(0.0)).otherwise(F.coalesce("_absent", F.lit(0.0)) + F.col("_delta"))
    return sums.join(absent, "feature", "left").select(*group_cols, "feature", "kind", psi.alias("psi_score"))


def drift_rows(counts: DataFrame, base: DriftBaseline, group_cols, rows_per_group: DataFrame) -> DataFrame:
    """PSI rows per group and account column with severity and the group's row count."""
    psi = psi_from_long_counts(counts, base.edges, base.shares(counts.sparkSession), group_cols)
    names = list(base.edges) + list(base.categorical)
    kinds = {f: ("numeric" if f in base.edges else "categorical") for f in names}
    # Every account column gets a row, including numeric columns without current values.
    grid = rows_per_group.select(*group_cols, "current_rows", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(kinds[f]).alias("kind")) for f in names])).alias("fk"))
    grid = grid.select(*group_cols, "current_rows", "fk.feature", "fk.kind")
    out = grid.join(psi.drop("kind"), [*group_cols, "feature"], "left")
    score = F.coalesce(F.col("psi_score"), F.lit(0.0))
    return out.select(*group_cols, "feature", "kind", "current_rows", score.alias("psi_score"),
                      severity_expr(score).alias("drift_severity"))

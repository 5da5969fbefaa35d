"""Evaluation of held-out scores: confusion counts, metrics, ROC AUC and curve, threshold tuning.

Every operator takes a score table with a 0/1 label and a probability and
evaluates many groups (model runs, splits) in one pass.  Nothing is
materialised per threshold: the 161-point sweep counts rows once per grid
cell, and the exact AUC groups rows by distinct score and accumulates
negatives below each score with bucketed running sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.functions import round6
from churnwatch.operators.ordering import ordered_scan

LABEL = "risk_label"
SCORE = "risk_probability"
RUN_GROUP = ["run_id", "session_id", "model_name", "split"]
METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]

GRID_SIZE = 161
GRID_LOW, GRID_HIGH = 0.10, 0.90
GRID_STEP = (GRID_HIGH - GRID_LOW) / (GRID_SIZE - 1)


def grid_threshold(i: int) -> float:
    """The i-th sweep threshold, 0.1 + i * ((0.9 - 0.1) / 160) in double arithmetic."""
    return GRID_LOW + i * GRID_STEP


def _grid_col(i: Column) -> Column:
    return F.lit(GRID_LOW) + i.cast("double") * F.lit(GRID_STEP)


def _ratio(a: Column, b: Column) -> Column:
    """a / b with 0/0 (or x/0) giving 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def metric_exprs(tp="tp", fp="fp", fn="fn", tn="tn") -> dict[str, Column]:
    """Accuracy, precision, recall and F1 from confusion counts, unrounded; any 0/0 gives 0."""
    tp, fp, fn, tn = (F.col(x) for x in (tp, fp, fn, tn))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return {
        "accuracy": _ratio(tp + tn, tp + fp + fn + tn),
        "precision": precision,
        "recall": recall,
        "f1": _ratio(F.lit(2.0) * precision * recall, precision + recall),
    }


def confusion_counts(df: DataFrame, group_cols, threshold, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """tp, fp, fn and tn per group; a row is predicted 1 when score >= threshold (a number or column)."""
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.col(score) >= thr
    pos, neg = F.col(label) == 1, F.col(label) == 0
    return df.groupBy(*group_cols).agg(
        F.count_if(pos & pred).alias("tp"), F.count_if(neg & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"), F.count_if(neg & ~pred).alias("tn"))


def score_counts(df: DataFrame, group_cols, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Positive and negative rows per group and distinct score."""
    return df.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def score_key(p: Column) -> Column:
    """A bucket key in [0, 1], non-decreasing in the probability, that spreads both tails.

    0.5 + atan(logit(p) / 4) / pi: confident scores near 0 or 1 fall into many
    buckets instead of the first or last one.  log and atan are semi-monotonic
    in the JVM, so the key never reverses the order of two scores.
    """
    logit = F.log(p) - F.log(F.lit(1.0) - p)
    spread = F.lit(0.5) + F.atan(logit / F.lit(4.0)) / F.lit(3.141592653589793)
    return (F.when(p <= F.lit(0.0), F.lit(0.0)).when(p >= F.lit(1.0), F.lit(1.0))
            .otherwise(F.least(F.greatest(spread, F.lit(0.0)), F.lit(1.0))))


def roc_auc(df: DataFrame, group_cols, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked correctly, ties half.

    Columns: group columns, positives, negatives, roc_auc (null when a class is absent).
    """
    counts = score_counts(df, group_cols, label, score)
    scanned = ordered_scan(counts, group_cols, score_key(F.col(score)), [F.col(score)], sums=["neg"])
    # Twice the count of correctly ordered pairs, in exact decimal arithmetic.
    twice = F.col("pos").cast("decimal(38,0)") * (F.lit(2) * F.col("_before_neg") + F.col("neg")).cast("decimal(38,0)")
    agg = scanned.groupBy(*group_cols).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                           F.sum(twice).alias("_twice"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_twice").cast("double")
                 / (F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*group_cols, "positives", "negatives", auc.alias("roc_auc"))


def approx_roc_auc(df: DataFrame, group_cols, bins: int = 1000, label: str = LABEL,
                   score: str = SCORE) -> DataFrame:
    """ROC AUC from scores cut into equal-width bins over [0, 1]; pairs within a bin count one half.

    Only groups with both classes are returned.
    """
    b = F.least(F.greatest(F.floor(F.col(score) * F.lit(bins)), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = (df.groupBy(*group_cols, b.alias("_bin"))
              .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))
    w = Window.partitionBy(*group_cols).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``bins`` rows per group, so this window is small.
    scanned = counts.withColumn("_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    twice = F.col("pos").cast("decimal(38,0)") * (F.lit(2) * F.col("_below") + F.col("neg")).cast("decimal(38,0)")
    agg = scanned.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(twice).alias("_t"))
    return (agg.where((F.col("P") > 0) & (F.col("N") > 0))
            .select(*group_cols, (F.col("_t").cast("double") / (F.lit(2.0) * F.col("P") * F.col("N"))).alias("roc_auc")))


def classification_metrics(df: DataFrame, group_cols, threshold=0.5, label: str = LABEL, score: str = SCORE,
                           auc: DataFrame | None = None) -> DataFrame:
    """Confusion counts and six-decimal accuracy, precision, recall, F1, ROC AUC and threshold per group."""
    counts = confusion_counts(df, group_cols, float(threshold), label, score)
    auc = auc if auc is not None else roc_auc(df, group_cols, label, score)
    m = metric_exprs()
    joined = counts.join(auc.select(*group_cols, "roc_auc"), list(group_cols), "left")
    return joined.select(*group_cols, "tp", "fp", "fn", "tn",
                         *[round6(m[k]).alias(k) for k in ("accuracy", "precision", "recall", "f1")],
                         round6(F.col("roc_auc")).alias("roc_auc"),
                         round6(F.lit(float(threshold))).alias("threshold"))


def _grid_index(score: Column) -> Column:
    """Number of sweep thresholds at or below the score (0..161), exact against the double grid."""
    est = F.least(F.greatest(F.floor((score - F.lit(GRID_LOW)) / F.lit(GRID_STEP)), F.lit(-1)),
                  F.lit(GRID_SIZE - 1)).cast("int")
    up = F.when((est + 1 <= GRID_SIZE - 1) & (_grid_col(est + 1) <= score), est + 1).otherwise(est)
    down = F.when((up >= 0) & (_grid_col(up) > score), up - 1).otherwise(up)
    return down + 1


def threshold_sweep(df: DataFrame, group_cols, label: str = LABEL, score: str = SCORE,
                    auc: DataFrame | None = None) -> DataFrame:
    """Confusion counts and metrics at each of the 161 grid thresholds, per group."""
    k = _grid_index(F.col(score))
    cells = df.groupBy(*group_cols, k.alias("_k")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    totals = cells.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    full = (totals.select(*group_cols, "P", "N", F.explode(F.sequence(F.lit(0), F.lit(GRID_SIZE))).alias("_k"))
            .join(cells, [*group_cols, "_k"], "left").fillna(0, subset=["pos", "neg"]))
    # Rows with grid index k are predicted 1 at every threshold i < k.
    w = Window.partitionBy(*group_cols).orderBy(F.desc("_k")).rowsBetween(Window.unboundedPreceding, 0)
    cum = full.select(*group_cols, "P", "N", (F.col("_k") - 1).alias("grid_index"),
                      F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp"))
    cum = cum.where(F.col("grid_index") >= 0).select(
        *group_cols, F.col("grid_index").cast("int").alias("grid_index"), "tp", "fp",
        (F.col("P") - F.col("tp")).alias("fn"), (F.col("N") - F.col("fp")).alias("tn"))
    auc = auc if auc is not None else roc_auc(df, group_cols, label, score)
    m = metric_exprs()
    return (cum.join(auc.select(*group_cols, "roc_auc"), list(group_cols), "left")
            .select(*group_cols, "grid_index", round6(_grid_col(F.col("grid_index"))).alias("threshold"),
                    "tp", "fp", "fn", "tn",
                    *[round6(m[x]).alias(x) for x in ("accuracy", "precision", "recall", "f1")],
                    round6(F.col("roc_auc")).alias("roc_auc")))


def best_threshold(df: DataFrame, group_cols, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Per group, the threshold with the best (F1, AUC, recall, precision); 0.5 first, then the grid.

    A candidate replaces the current best only when strictly greater, so ties
    keep 0.5, else the earliest grid point.  Threshold at three decimals.
    """
    auc = roc_auc(df, group_cols, label, score)
    at_half = classification_metrics(df, group_cols, 0.5, label, score, auc=auc).withColumn("_order", F.lit(0))
    sweep = threshold_sweep(df, group_cols, label, score, auc=auc).withColumn("_order", F.col("grid_index") + 1)
    cols = [*group_cols, "threshold", *METRICS, "_order"]
    cands = at_half.select(*cols).unionByName(sweep.select(*cols))
    key = F.struct(F.col("f1"), F.coalesce(F.col("roc_auc"), F.lit(-1.0)), F.col("recall"), F.col("precision"),
                   -F.col("_order"))
    best = cands.groupBy(*group_cols).agg(F.max_by(F.struct(*["threshold", *METRICS]), key).alias("b"))
    return best.select(*group_cols, F.bround(F.col("b.threshold"), 3).alias("threshold"),
                       *[F.col(f"b.{x}").alias(x) for x in METRICS])


def roc_curve(df: DataFrame, group_cols, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """ROC points by descending score without collinear inner points, (0, 0) first.

    Columns: group columns, point, threshold, fpr, tpr.  Groups lacking a class are omitted.
    """
    counts = score_counts(df, group_cols, label, score)
    desc_key = F.lit(1.0) - score_key(F.col(score))
    scanned = ordered_scan(counts, group_cols, desc_key, [-F.col(score)], sums=["pos", "neg"],
                           leads=["pos", "neg"])
    last = F.col("_next_pos").isNull()
    first = F.col("_pos") == 1
    same_step = (F.col("_next_pos") == F.col("pos")) & (F.col("_next_neg") == F.col("neg"))
    kept = scanned.where(first | last | ~same_step).select(
        *group_cols, F.col(score).alias("threshold"),
        (F.col("_before_neg") + F.col("neg")).alias("fp"), (F.col("_before_pos") + F.col("pos")).alias("tp"))
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    numbered = ordered_scan(kept, group_cols, F.lit(1.0) - score_key(F.col("threshold")), [-F.col("threshold")])
    origin = totals.select(*group_cols, F.lit(0).cast("bigint").alias("_pos"),
                           F.lit(float("inf")).alias("threshold"), F.lit(0).cast("bigint").alias("fp"),
                           F.lit(0).cast("bigint").alias("tp"))
    points = numbered.select(*group_cols, "_pos", "threshold", "fp", "tp").unionByName(origin)
    return (points.join(totals.where((F.col("P") > 0) & (F.col("N") > 0)), list(group_cols))
            .select(*group_cols, F.col("_pos").cast("int").alias("point"), "threshold",
                    (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr")))


def model_scorecard(scores: DataFrame, run_cols=("run_id", "session_id", "model_name"),
                    label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Per run: the validation-tuned threshold and validation and test metrics at that threshold."""
    run_cols = list(run_cols)
    val = scores.where(F.col("split") == "validation")
    test = scores.where(F.col("split") == "test")
    tuned = best_threshold(val, run_cols, label, score)
    thresholds = tuned.select(*run_cols, F.col("threshold").alias("_thr"))
    test_t = test.join(thresholds, run_cols)
    counts = confusion_counts(test_t, run_cols + ["_thr"], F.col("_thr"), label, score)
    auc = roc_auc(test, run_cols, label, score)
    m = metric_exprs()
    test_m = counts.join(auc.select(*run_cols, "roc_auc"), run_cols, "left").select(
        *run_cols, *[round6(m[x]).alias(f"test_{x}") for x in ("accuracy", "precision", "recall", "f1")],
        round6(F.col("roc_auc")).alias("test_roc_auc"), F.col("_thr").alias("test_threshold"))
    out = tuned.select(*run_cols, *[F.col(x).alias(f"validation_{x}") for x in METRICS],
                       F.col("threshold").alias("validation_threshold"))
    out = out.join(test_m, run_cols, "left")
    model_col = "model_name" if "model_name" in run_cols else run_cols[0]
    ordered = [c for c in run_cols if c != "model_name"]
    return out.select(*ordered, F.col(model_col).alias("model"),
                      *[f"validation_{x}" for x in METRICS], "validation_threshold",
                      *[f"test_{x}" for x in METRICS],
                      F.coalesce(F.col("test_threshold"), F.col("validation_threshold")).alias("test_threshold"))


MODEL_PREFERENCE = ("logistic_regression", "random_forest", "hist_gradient_boosting")


def select_champion(scorecard: DataFrame, scores: DataFrame, session_col: str = "session_id") -> DataFrame:
    """Per session, the best run by validation F1, AUC and recall, then model preference and run id."""
    pref = F.coalesce(F.array_position(F.array(*[F.lit(m) for m in MODEL_PREFERENCE]), F.col("model")),
                      F.lit(len(MODEL_PREFERENCE) + 1))
    w = Window.partitionBy(session_col).orderBy(
        F.desc_nulls_last("validation_f1"), F.desc_nulls_last("validation_roc_auc"),
        F.desc_nulls_last("validation_recall"), pref, F.col("run_id"))
    # One row per model run: a small table.
    best = scorecard.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    sizes = (scores.groupBy("run_id").agg(F.count_if(F.col("split") == "validation").alias("validation_rows"),
                                           F.count_if(F.col("split") == "test").alias("test_rows")))
    return best.join(sizes, ["run_id"], "left").select(
        session_col, "run_id", F.col("model").alias("best_model"),
        *[F.col(f"test_{x}").alias(x) for x in METRICS],
        F.col("validation_threshold").alias("threshold"),
        F.coalesce("validation_rows", F.lit(0)).alias("validation_rows"),
        F.coalesce("test_rows", F.lit(0)).alias("test_rows"))

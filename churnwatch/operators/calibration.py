"""Decisions from model scores: thresholds by cost, and probabilities that mean real risk."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.functions import count_at_or_below_sql, round6
from churnwatch.operators.evaluation import LABEL, RUN_GROUP, SCORE, metric_exprs

RUN = [c for c in RUN_GROUP if c != "split"]
DEFAULT_GRID = tuple(i / 20 for i in range(1, 20))
_CELLS = 1024


def tune_cost_threshold(scores: DataFrame, miss_cost: float = 5.0, review_cost: float = 1.0,
                        grid: tuple[float, ...] = DEFAULT_GRID) -> DataFrame:
    """Per run, the grid threshold with the least cost on validation rows, and what it costs on test rows.

    A missed account costs ``miss_cost``, a needless review ``review_cost``;
    ties go to the smallest threshold.  ``f1_threshold`` is the grid value with
    the best F1, then recall and precision.  Test values are null without test rows.
    """
    grid = sorted({float(g) for g in grid})
    if not grid or not all(0 <= g <= 1 for g in grid):
        raise ValueError("the grid needs at least one threshold, all within 0 and 1")
    if miss_cost <= 0 or review_cost <= 0:
        raise ValueError("costs must be positive")
    # Rows are counted once per grid cell; a row in cell k reaches the first k thresholds.
    cells = scores.groupBy(*RUN_GROUP, F.expr(count_at_or_below_sql(SCORE, grid)).alias("cell")).agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg"))
    at = F.posexplode(F.array(*map(F.lit, grid))).alias("i", "threshold")
    reached = F.col("cell") > F.col("i")
    counts = cells.select("*", at).groupBy(*RUN_GROUP, "threshold").agg(
        F.sum(F.when(reached, F.col("pos")).otherwise(0)).alias("tp"), F.sum(F.when(reached, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(reached, 0).otherwise(F.col("pos"))).alias("fn"), F.sum(F.when(reached, 0).otherwise(F.col("neg"))).alias("tn"))
    counts = counts.withColumn("cost", F.lit(float(miss_cost)) * F.col("fn") + F.lit(float(review_cost)) * F.col("fp"))
    m = metric_exprs()
    by_f1 = F.struct(*[round6(m[x]) for x in ("f1", "recall", "precision")], -F.col("threshold"))
    chosen = counts.where("split = 'validation'").groupBy(*RUN).agg(
        F.min_by(F.struct("threshold", "fn", "fp", "cost"), F.struct("cost", "threshold")).alias("v"),
        F.max_by("threshold", by_f1).alias("f1_threshold"))
    test = counts.where("split = 'test'").select(F.col("run_id").alias("of"), F.col("threshold").alias("at"), "fn", "fp", "cost")
    by_cost = test.select("of", "at", F.col("fn").alias("test_fn"), F.col("fp").alias("test_fp"), F.col("cost").alias("test_cost"))
    out = chosen.join(by_cost, (F.col("run_id") == F.col("of")) & (F.col("v.threshold") == F.col("at")), "left").drop("of", "at")
    by_f1 = test.select("of", "at", F.col("cost").alias("f1_test_cost"))
    out = out.join(by_f1, (F.col("run_id") == F.col("of")) & (F.col("f1_threshold") == F.col("at")), "left")
    return out.select(*RUN, "v.threshold", F.col("v.fn").alias("validation_fn"), F.col("v.fp").alias("validation_fp"),
                      F.col("v.cost").alias("validation_cost"), "test_fn", "test_fp", "test_cost", "f1_threshold", "f1_test_cost")


def _pool(rows: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbouring score ranges until the share of label 1 rises from each to the next."""
    blocks: list[list] = []
    for run, low, high, pos, n in rows.sort_values("low")[["run_id", "low", "high", "pos", "n"]].itertuples(index=False):
        while blocks and blocks[-1][3] * n >= pos * blocks[-1][4]:
            _, low, _, before, count = blocks.pop()
            pos, n = pos + before, n + count
        blocks.append([run, low, high, pos, n])
    return pd.DataFrame(blocks, columns=["run_id", "low", "high", "pos", "n"])


def fit_calibration(validation: DataFrame) -> DataFrame:
    """The rising step function with the least squared error, as (run_id, low, high, value) per step.

    Scores are pooled within narrow ranges in parallel first; only the steps
    left over are pooled per run, which gives the same function.
    """
    schema = "run_id bigint, low double, high double, pos bigint, n bigint"
    score = F.col(SCORE)
    counts = validation.groupBy("run_id", score.alias("low")).agg(
        F.first(score).alias("high"), F.sum(F.col(LABEL).cast("bigint")).alias("pos"), F.count("*").alias("n"))
    ranges = counts.groupBy("run_id", F.floor(F.col("low") * _CELLS).alias("cell")).applyInPandas(_pool, schema)
    steps = ranges.groupBy("run_id").applyInPandas(_pool, schema)
    return steps.select("run_id", "low", "high", (F.col("pos") / F.col("n")).alias("value"))


def apply_calibration(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """The scores with ``calibrated_probability``: linear between steps, constant outside; null for a run without steps."""
    following = Window.partitionBy("run_id").orderBy("low")
    ends = steps.select(F.col("run_id").alias("of"), "low", "high", "value", F.lead("low").over(following).alias("next_low"),
                        F.lead("value").over(following).alias("next_value"), (F.row_number().over(following) == 1).alias("first"))

    def cell(score):
        return F.greatest(F.lit(0), F.least(F.lit(_CELLS), F.floor(score * _CELLS))).cast("int")

    # A step is looked up by the narrow ranges that it and the gap after it touch.
    start = F.when(F.col("first"), 0).otherwise(cell(F.col("low")))
    ends = ends.withColumn("cell", F.explode(F.sequence(start, F.coalesce(cell(F.col("next_low")), F.lit(_CELLS)))))
    p = F.col(SCORE)
    here = ((F.col("run_id") == F.col("of")) & (cell(p) == F.col("cell")) & (F.col("first") | (p >= F.col("low")))
            & (F.col("next_low").isNull() | (p < F.col("next_low"))))
    between = F.col("value") + (F.col("next_value") - F.col("value")) * (p - F.col("high")) / (F.col("next_low") - F.col("high"))
    value = F.when((p <= F.col("high")) | F.col("next_low").isNull(), F.col("value")).otherwise(between)
    return scores.join(ends, here, "left").select(*[scores[c] for c in scores.columns], value.alias("calibrated_probability"))

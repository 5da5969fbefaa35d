"""Reports over stored scores: current run per batch, bands, actions, summaries, top accounts, histograms.

A batch may be scored more than once; the current scores of a batch are the
rows of its latest run.  The latest run is found from a small aggregate of
(batch, run) pairs and applied with a semi-join, so a batch that
holds a large share of the rows is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.columns import BANDS, DEFAULT_HIGH, DEFAULT_MEDIUM
from churnwatch.functions import action_of, band_of
from churnwatch.operators.planning import materialize_small

BATCH = "batch_id"
RUN = "scoring_run"
SCORE = "risk_probability"


def latest_runs(scores: DataFrame) -> DataFrame:
    """(batch_id, scoring_run) of each batch's latest run: greatest max(scored_at), ties to the larger run."""
    runs = scores.groupBy(BATCH, RUN).agg(F.max("scored_at").alias("_last"))
    w = Window.partitionBy(BATCH).orderBy(F.desc("_last"), F.desc(RUN))
    # One row per (batch, run): bounded by the number of scoring runs, not by rows.
    return runs.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(BATCH, RUN)


def current_batch_scores(scores: DataFrame) -> DataFrame:
    """Rows of each batch's latest scoring run, all columns unchanged."""
    latest = materialize_small(latest_runs(scores))
    return scores.join(latest, [BATCH, RUN], "left_semi")


def with_band(scores: DataFrame, medium: float = DEFAULT_MEDIUM, high: float = DEFAULT_HIGH) -> DataFrame:
    return scores.withColumn("risk_category", band_of(F.col(SCORE), medium, high))


def risk_band(scores: DataFrame, medium: float = DEFAULT_MEDIUM, high: float = DEFAULT_HIGH) -> DataFrame:
    return scores.select(RUN, BATCH, "customer_id", SCORE, band_of(F.col(SCORE), medium, high).alias("risk_category"))


def recommended_action(scores: DataFrame, medium: float = DEFAULT_MEDIUM, high: float = DEFAULT_HIGH) -> DataFrame:
    banded = risk_band(scores, medium, high)
    return banded.withColumn("recommended_action", action_of(F.col("risk_category")))


def portfolio_summary(current: DataFrame, high: float = DEFAULT_HIGH) -> DataFrame:
    return current.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("accounts_scored"),
        F.count_if(F.col(SCORE) >= F.lit(high)).alias("high_risk_accounts"),
        F.avg(SCORE).alias("mean_probability"))


def band_distribution(current: DataFrame, medium: float = DEFAULT_MEDIUM, high: float = DEFAULT_HIGH) -> DataFrame:
    """Rows and share per batch and band, all three bands shown."""
    band = band_of(F.col(SCORE), medium, high)
    counts = current.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(band == F.lit(b)).alias(f"_{b}") for b in BANDS])
    rows = F.array(*[F.struct(F.lit(b).alias("risk_category"), F.col(f"_{b}").alias("accounts")) for b in BANDS])
    return counts.select(BATCH, "_n", F.inline(rows)).select(
        BATCH, "risk_category", "accounts", (F.col("accounts") / F.col("_n")).alias("share"))


def top_risk_accounts(current: DataFrame, k: int = 25, medium: float = DEFAULT_MEDIUM,
                      high: float = DEFAULT_HIGH) -> DataFrame:
    """The k highest-probability rows per batch, ties by customer id; with band and action.

    The row-number filter is planned with a partial group limit before the
    shuffle, so each batch sends at most k rows per input partition.
    """
    w = Window.partitionBy(BATCH).orderBy(F.desc(SCORE), F.asc("customer_id"))
    top = current.select(BATCH, "customer_id", SCORE).withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= k)
    band = band_of(F.col(SCORE), medium, high)
    return top.select(BATCH, F.col("rank").cast("int").alias("rank"), "customer_id", SCORE,
                      band.alias("risk_category"), action_of(band).alias("recommended_action"))


def action_summary(current: DataFrame, medium: float = DEFAULT_MEDIUM, high: float = DEFAULT_HIGH) -> DataFrame:
    band = band_of(F.col(SCORE), medium, high)
    return (current.select(BATCH, band.alias("risk_category"))
            .groupBy(BATCH, "risk_category").agg(F.count(F.lit(1)).alias("accounts"))
            .select(BATCH, "risk_category", action_of(F.col("risk_category")).alias("recommended_action"), "accounts")
            .orderBy(BATCH, F.desc("accounts"), "risk_category"))


def equal_width_histogram(df: DataFrame, group_cols, value: str, bins: int) -> DataFrame:
    """Per group: ``bins`` equal-width bins over [min, max] (or v +- 0.5 when constant); last bin closed.

    Columns: group columns, bin, lower, upper, rows; empty bins included.
    """
    group_cols = list(group_cols)
    ranges = df.groupBy(*group_cols).agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    ranges = ranges.where(F.col("_min").isNotNull()).select(
        *group_cols,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"))
    ranges = materialize_small(ranges)
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    est = F.least(F.greatest(F.floor((F.col(value) - F.col("_lo")) / width), F.lit(0)), F.lit(bins - 1))
    # Settle values that float rounding put next to their bin, against the exact edges lo + i * w.
    v = F.col(value)
    down = F.when((est > 0) & (v < F.col("_lo") + est * width), est - 1).otherwise(est)
    b = F.when((down < bins - 1) & (v >= F.col("_lo") + (down + 1) * width), down + 1).otherwise(down).cast("int")
    counts = (df.where(F.col(value).isNotNull()).join(ranges, group_cols)
              .groupBy(*group_cols, b.alias("bin")).agg(F.count(F.lit(1)).alias("rows")))
    grid = ranges.select(*group_cols, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return (grid.join(counts, [*group_cols, "bin"], "left")
            .select(*group_cols, F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo") + F.col("bin") * w).alias("lower"),
                    (F.col("_lo") + (F.col("bin") + 1) * w).alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def score_histogram(current: DataFrame, bins: int = 25) -> DataFrame:
    return equal_width_histogram(current, [BATCH], SCORE, bins)


def prediction_trend(current: DataFrame, batches: DataFrame, high: float = DEFAULT_HIGH) -> DataFrame:
    """Per scored batch in snapshot order: rows, mean probability, high-risk share and change from the previous.

    The summary has one row per batch, so ordering it in a single window is cheap.
    """
    summary = current.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("accounts"), F.avg(SCORE).alias("mean_probability"),
        (F.count_if(F.col(SCORE) >= F.lit(high)) / F.count(F.lit(1))).alias("high_risk_share"))
    snapshots = batches.groupBy(BATCH).agg(F.min("as_of").alias("as_of"))
    w = Window.orderBy(F.asc_nulls_last("as_of"), F.asc(BATCH))
    joined = summary.join(snapshots, [BATCH], "left")
    return joined.select(
        BATCH, "as_of", "accounts", "mean_probability", "high_risk_share",
        F.lag(BATCH).over(w).alias("previous_batch_id"),
        (F.col("mean_probability") - F.lag("mean_probability").over(w)).alias("mean_probability_change"),
        (F.col("high_risk_share") - F.lag("high_risk_share").over(w)).alias("high_risk_share_change"))

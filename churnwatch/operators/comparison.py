"""Whether a training session's champion ranks accounts better than its rivals, or leads only by chance.

Two models score the same accounts, so their ROC AUCs are not independent.
The error of their difference comes from the accounts' own contributions: how
many accounts of the other label each one is ranked correctly against, under
the one model and under the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.columns import ID, LABEL
from churnwatch.operators.evaluation import SCORE, score_counts, score_key
from churnwatch.operators.ordering import ordered_scan
from churnwatch.operators.planning import materialize_small

PAIR = ["session_id", "champion_run_id", "rival_run_id"]


def champion_lead(scores: DataFrame, champions: DataFrame) -> DataFrame:
    """The champion's lead in ROC AUC over every other run of its session, with standard error and z-score.

    ``champions`` names each session's champion ``run_id``.  Both models are
    compared on the test accounts that both scored; an account's score is its
    greatest one.  Accounts without an id or a score, or with both labels, are left out.
    Values that are undefined, such as the error with one account of a label, are null.
    """
    tests = scores.where(F.col("split") == "test")
    accounts = tests.where(F.col(ID).isNotNull() & F.col(SCORE).isNotNull()).groupBy("session_id", "run_id", ID).agg(
        F.max(SCORE).alias(SCORE), F.min(LABEL).alias("low"), F.max(LABEL).alias("high"))
    runs = tests.select("session_id", "run_id").distinct()
    # One row per model run.
    pairs = materialize_small(
        champions.select("session_id", F.col("run_id").alias("champion_run_id")).join(runs, "session_id")
        .join(runs.select("session_id", F.col("run_id").alias("champion_run_id")), ["session_id", "champion_run_id"])
        .where(F.col("run_id") != F.col("champion_run_id"))
        .select("session_id", "champion_run_id", F.col("run_id").alias("rival_run_id")))

    def scored_by(role: str) -> DataFrame:
        names = [F.col(c).alias(f"{role}_{c}") for c in ("run_id", SCORE, "low", "high")]
        return accounts.select("session_id", ID, *names)

    both = (pairs.join(scored_by("champion"), ["session_id", "champion_run_id"])
            .join(scored_by("rival"), ["session_id", "rival_run_id", ID]))
    label = F.least("champion_low", "rival_low")
    both = both.where(label == F.greatest("champion_high", "rival_high"))
    sides = F.inline(F.array(*[F.struct(F.lit(role).alias("role"), F.col(f"{role}_{SCORE}").alias(SCORE))
                               for role in ("champion", "rival")]))
    rows = both.select(*PAIR, ID, label.alias(LABEL), sides)

    # Accounts are counted once per distinct score; running sums over these tell how many lie below.
    group = [*PAIR, "role"]
    counts = score_counts(rows, group)
    ranks = ordered_scan(counts, group, score_key(F.col(SCORE)), [F.col(SCORE)], sums=["pos", "neg"])
    ranks = ranks.select(*group, SCORE, (2 * F.col("_before_neg") + F.col("neg")).alias("above_negatives"),
                         (2 * F.col("_before_pos") + F.col("pos")).alias("above_positives"))
    # Twice the number of accounts of the other label below this one, ties half.  For a negative, the number above
    # it is the total less this, so only the sign of its differences changes, not their variance.
    won = F.when(F.col(LABEL) == 1, F.col("above_negatives")).otherwise(F.col("above_positives"))
    placed = rows.join(ranks, [*group, SCORE]).groupBy(*PAIR, ID, LABEL).agg(
        *[F.max(F.when(F.col("role") == role, won)).alias(role) for role in ("champion", "rival")])

    positive, negative = F.col(LABEL) == 1, F.col(LABEL) == 0
    change = (F.col("champion") - F.col("rival")).cast("double")
    sums = placed.groupBy(*PAIR).agg(
        F.count_if(positive).alias("p"), F.count_if(negative).alias("n"),
        *[F.sum(F.when(positive, F.col(role)).cast("decimal(38,0)")).cast("double").alias(role) for role in ("champion", "rival")],
        F.var_samp(F.when(positive, change)).alias("s1"), F.var_samp(F.when(negative, change)).alias("s0"))
    p, n = F.col("p").cast("double"), F.col("n").cast("double")
    defined = (p > 0) & (n > 0)
    error = F.when((p > 1) & (n > 1), F.sqrt(F.col("s1") / (4 * n * n * p) + F.col("s0") / (4 * p * p * n)))
    lead = F.when(defined, (F.col("champion") - F.col("rival")) / (2 * p * n))
    return pairs.join(sums, PAIR, "left").select(
        *PAIR, F.coalesce(F.col("p") + F.col("n"), F.lit(0)).alias("accounts"),
        F.when(defined, F.col("champion") / (2 * p * n)).alias("champion_auc"),
        F.when(defined, F.col("rival") / (2 * p * n)).alias("rival_auc"),
        lead.alias("lead"), error.alias("standard_error"), F.when(error > 0, lead / error).alias("z_score"))

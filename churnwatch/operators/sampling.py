"""Repeatable splits, samples, perturbations and rule-based labels.

Every random choice is a keyed draw: a hash of a seed, a purpose tag and the
row's values and, among equal rows, the copy's number.  Results therefore do not
depend on partitioning or row order, and a recomputed partition after a lost
executor draws the same values.
Exact-size selections rank rows by their draw with ``keyed_positions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.columns import ID, LABEL
from churnwatch.functions import keyed_int, keyed_normal, keyed_uniform, nan_to_null
from churnwatch.operators.ordering import keyed_positions
from churnwatch.operators.quantiles import exact_quantiles
from churnwatch.session import work_dir


def _all_cols(df: DataFrame):
    return [F.col(f"`{c}`") for c in df.columns]


_COPY = "_copy"
_COPIES_PER_TASK = 100_000
_SAMPLE_PER_TASK = 100_000
_SLOTS = 1 << 20


def number_copies(df: DataFrame) -> DataFrame:
    """The same rows with ``_copy``, which counts equal rows from 0.

    Only the rows' hashes are shuffled to find those that repeat.  A row stays
    where it is unless its hash falls into the slot of a repeated one; at most 2^20
    slot numbers are broadcast.
    """
    tagged = df.withColumn("_slot", F.xxhash64(*_all_cols(df)))
    slot = F.col("_slot").bitwiseAND(F.lit(_SLOTS - 1))
    repeated = tagged.groupBy("_slot").count().where("count > 1").select(slot.alias("_slot")).distinct()
    tagged = tagged.withColumn("_slot", slot)
    # A semi or anti join, or a check for nulls, would move below the input's own projection.  With a hash
    # of many computed columns in it, the optimizer would then list a constraint for every combination of them.
    marked = F.broadcast(repeated.withColumn("_repeats", F.lit(True)))
    single = tagged.join(marked, "_slot", "left").where(F.col("_repeats").isNull())
    several = tagged.join(marked, "_slot").select(*_all_cols(df))
    return single.select(*_all_cols(df), F.lit(0).cast("bigint").alias(_COPY)).unionByName(_numbered(several))


def _numbered(df: DataFrame) -> DataFrame:
    """Equal rows are counted before the shuffle and written out again after it.

    A row with very many copies is written out by several tasks.
    """
    counted = df.groupBy(*_all_cols(df)).agg(F.count("*").alias("_rows"))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = counted.where(F.col("_rows") <= _COPIES_PER_TASK).withColumn("_from", F.lit(0).cast("bigint"))
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("_rows") - 1, F.lit(_COPIES_PER_TASK).cast("bigint"))
    many = counted.where(F.col("_rows") > _COPIES_PER_TASK).withColumn("_from", F.explode(starts)).repartition(tasks)
    last = F.least(F.col("_from") + _COPIES_PER_TASK, F.col("_rows")) - 1
    return few.unionByName(many).select(*_all_cols(df), F.explode(F.sequence("_from", last)).alias(_COPY))


def stratified_split(df: DataFrame, seed: int = 42, test_share: float = 0.2,
                     validation_share: float = 0.25, label: str = LABEL) -> DataFrame:
    """Add ``split`` (train, validation or test), exact shares within each label.

    Per label with n rows: test gets ceil(test_share * n) rows, validation
    ceil(validation_share * rest) of the remainder, train the others.
    """
    copies = number_copies(df)
    ranked = keyed_positions(copies, [label], keyed_uniform(seed, "split", *_all_cols(copies)))
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(label, F.ceil(F.col("_n") * F.lit(test_share)).alias("_n_test"), "_n")
    sizes = sizes.select(label, "_n_test",
                         (F.col("_n_test") + F.ceil((F.col("_n") - F.col("_n_test")) * F.lit(validation_share)))
                         .alias("_n_eval"))
    # One row per label value, so the broadcast is bounded by the label's domain.
    out = ranked.join(F.broadcast(sizes), [label])
    split = (F.when(F.col("_pos") <= F.col("_n_test"), F.lit("test"))
             .when(F.col("_pos") <= F.col("_n_eval"), F.lit("validation"))
             .otherwise(F.lit("train")))
    return out.select(*[F.col(f"`{c}`") for c in df.columns], split.alias("split"))


def new_ids(prefix: str, pos) -> F.Column:
    """``prefix`` and the number padded to at least six digits, never truncated."""
    return F.format_string(f"{prefix}%06d", pos)


def sample_unlabelled(df: DataFrame, rows: int = 750, seed: int = 2026, label: str = LABEL,
                      prefix: str = "NEW-") -> DataFrame:
    """Exactly min(rows, n) rows without replacement, label dropped, fresh ``NEW-`` ids.

    The rows with the smallest draws are taken.  For a sample that one task can hold, every
    task sends on only its own smallest draws; a larger one is numbered in parallel.
    """
    copies = number_copies(df)
    draw = keyed_uniform(seed, "sample", *_all_cols(copies))
    if rows <= _SAMPLE_PER_TASK:
        order = ["_draw", *_all_cols(copies)]
        smallest = copies.withColumn("_draw", draw).orderBy(*order).limit(rows)
        chosen = smallest.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
    else:
        chosen = keyed_positions(copies, [], draw).where(F.col("_pos") <= F.lit(rows))
    keep = [c for c in df.columns if c not in (label, ID)]
    return chosen.select(new_ids(prefix, F.col("_pos")).alias(ID), *[F.col(f"`{c}`") for c in keep])


def inject_drift(df: DataFrame, share: float = 0.28, seed: int = 2026, flag: str | None = "shifted") -> DataFrame:
    """Shift a random share of rows toward more tickets and failures and lower satisfaction and usage."""
    copies = number_copies(df)
    cols = _all_cols(copies)
    chosen = keyed_uniform(seed, "drift", *cols) < F.lit(share)
    tickets = F.coalesce(F.col("support_ticket_count"), F.lit(0)) + keyed_int(seed, "tickets", 1, 4, *cols)
    failed = F.coalesce(F.col("failed_interactions"), F.lit(0)) + keyed_int(seed, "failed", 0, 2, *cols)
    sat_drop = F.lit(0.1) + keyed_uniform(seed, "satisfaction", *cols) * F.lit(0.7)
    use_drop = F.lit(2.0) + keyed_uniform(seed, "usage", *cols) * F.lit(10.0)
    sat = F.coalesce(nan_to_null(F.col("satisfaction_score")), F.lit(3.5)) - sat_drop
    use = F.coalesce(nan_to_null(F.col("product_usage_score")), F.lit(60.0)) - use_drop
    shifted = {
        "support_ticket_count": tickets.cast("bigint"),
        "failed_interactions": failed.cast("bigint"),
        "satisfaction_score": F.least(F.greatest(sat, F.lit(1.0)), F.lit(5.0)),
        "product_usage_score": F.least(F.greatest(use, F.lit(1.0)), F.lit(100.0)),
    }
    x = copies.withColumn("_chosen", chosen)
    out = [F.when(F.col("_chosen"), shifted[c]).otherwise(F.col(c)).alias(c) if c in shifted
           else F.col(f"`{c}`") for c in df.columns]
    if flag:
        out.append(F.col("_chosen").alias(flag))
    return x.select(*out)


NULL_RATES = {
    "monthly_spend": 0.015,
    "product_usage_score": 0.015,
    "avg_response_time_hours": 0.015,
    "avg_resolution_time_hours": 0.015,
    "satisfaction_score": 0.015,
    "contract_type": 0.01,
    "region": 0.01,
    "renewal_status": 0.01,
}


def inject_nulls(df: DataFrame, rates: dict | None = None, seed: int = 42) -> DataFrame:
    """Blank each cell independently at its column's rate; other columns untouched."""
    rates = NULL_RATES if rates is None else rates
    copies = number_copies(df)
    cols = _all_cols(copies)
    out = []
    for c in df.columns:
        if c in rates:
            hit = keyed_uniform(seed, f"null:{c}", *cols) < F.lit(rates[c])
            out.append(F.when(hit, F.lit(None)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return copies.select(*out)


def make_demo_batch(df: DataFrame, rows: int = 750, seed: int = 2026, share: float = 0.28) -> DataFrame:
    """An unlabelled sample with fresh ids, part of it shifted, to exercise scoring and drift."""
    sample = sample_unlabelled(df, rows=rows, seed=seed)
    return inject_drift(sample, share=share, seed=seed, flag=None)


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights per label: total rows / (2 * rows of the label)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per label value, so the total over all of them is a tiny window.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", (total / (F.lit(2.0) * F.col("rows"))).alias("weight"))


# Weights of the rule-based churn-risk score: per-unit terms, then indicator terms.
RULE_UNIT_WEIGHTS = {
    "support_ticket_count": 0.115,
    "avg_response_time_hours": 0.030,
    "avg_resolution_time_hours": 0.007,
    "product_usage_score": -0.030,
    "satisfaction_score": -0.78,
    "failed_interactions": 0.46,
    "previous_escalations": 0.78,
    "severity_high_count": 0.31,
    "severity_critical_count": 0.72,
}
RULE_USED_NUMERICS = tuple(RULE_UNIT_WEIGHTS) + ("renewal_due_days", "account_age_months", "monthly_spend")


def _ind(cond) -> F.Column:
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def rule_risk_score(df: DataFrame, spend_p85: float | None = None) -> DataFrame:
    """Add ``score``, the weighted rule score; null when a numeric input is missing or not finite."""
    if spend_p85 is None:
        spend_p85 = exact_quantiles(df, ["monthly_spend"], [0.85])["monthly_spend"]["q"][0]
    c = F.col
    score = F.lit(0.0)
    for name, w in RULE_UNIT_WEIGHTS.items():
        score = score + F.lit(w) * c(name).cast("double")
    contract, segment, due = c("contract_type"), c("customer_segment"), c("renewal_due_days")
    p85 = F.lit(spend_p85).cast("double")
    score = (score
             + F.lit(0.80) * _ind(contract == "monthly") - F.lit(0.45) * _ind(contract == "multi_year")
             + F.lit(0.28) * _ind(segment == "SMB") - F.lit(0.18) * _ind(segment == "Strategic")
             + F.lit(1.28) * _ind(due < 0) + F.lit(0.82) * _ind((due >= 0) & (due <= 45))
             + F.lit(0.62) * _ind(c("account_age_months") < 6)
             + F.lit(0.90) * _ind((c("monthly_spend") > p85) & (c("product_usage_score") < 45))
             + F.lit(0.95) * _ind((c("support_ticket_count") >= 9) & (c("satisfaction_score") <= 3.6))
             + F.lit(0.85) * _ind((c("failed_interactions") >= 4) & (c("previous_escalations") >= 1))
             + F.lit(0.88) * _ind((c("severity_critical_count") >= 2) | (c("severity_high_count") >= 5)))
    valid = F.lit(True)
    for name in RULE_USED_NUMERICS:
        v = c(name).cast("double")
        valid = valid & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    if spend_p85 is None:
        valid = F.lit(False)
    return df.withColumn("score", F.when(valid, score))


def quantile_label(scored: DataFrame, noise: float = 0.55, seed: int = 42, share: float = 0.2,
                   id_col: str = ID) -> DataFrame:
    """Label the top ``share`` of rows by score plus normal noise, drawn for every row, copies included.

    ``new_label`` is 1 when the signal is at or above the (1 - share) quantile
    of all signals.  Rows without a score are dropped.
    """
    # Stored first: Spark's optimiser would copy the score's long expression into every branch below.
    path = f"{work_dir(scored.sparkSession, 'labels')}/scored"
    scored.write.parquet(path)
    stored = scored.sparkSession.read.schema(scored.schema).parquet(path)
    rows = number_copies(stored.where(F.col("score").isNotNull()))
    noisy = rows.withColumn("signal", F.col("score") + F.lit(float(noise))
                            * keyed_normal(seed, "label", *_all_cols(rows)))
    cut = exact_quantiles(noisy, ["signal"], [1.0 - share])["signal"]["q"][0]
    label = (F.col("signal") >= F.lit(cut)).cast("int") if cut is not None else F.lit(0)
    return noisy.select(id_col, "score", "signal", label.alias("new_label"))


def assign_upload_ids(df: DataFrame, batch_col: str = "batch_id", id_col: str = ID,
                      prefix: str = "UPLOAD-", seed: int = 7) -> DataFrame:
    """Give rows without an id a batch-local ``UPLOAD-`` id numbered 1..k without gaps.

    Rows with an id keep it.  The numbering follows a hash of the row, so it
    is the same on any partitioning; a hot batch is numbered in parallel.
    """
    missing = df.where(F.col(id_col).isNull())
    present = df.where(F.col(id_col).isNotNull())
    ranked = keyed_positions(missing, [batch_col], keyed_uniform(seed, "upload-id", *_all_cols(missing)))
    filled = ranked.select(*[new_ids(prefix, F.col("_pos")).alias(c) if c == id_col else F.col(f"`{c}`")
                             for c in df.columns])
    return present.unionByName(filled)


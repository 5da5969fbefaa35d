"""Profiles of the labelled accounts: label shares, histograms, risk by segment, correlations.

Each profile is one aggregate pass; correlations take a second one, in which
every task adds up the products of all column pairs as one matrix.  A missing value
leaves out its row only for the pairs of its column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.columns import LABEL, NUMERIC_COLUMNS
from churnwatch.functions import finite_or_null
from churnwatch.operators.reports import equal_width_histogram

HISTOGRAM_COLUMNS = (
    "account_age_months",
    "monthly_spend",
    "product_usage_score",
    "support_ticket_count",
    "avg_resolution_time_hours",
    "satisfaction_score",
    "failed_interactions",
    "previous_escalations",
)


def label_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    # At most one row per label value.
    return counts.select(label, "rows", (F.col("rows") / F.sum("rows").over(w)).alias("share"))


def numeric_histograms(df: DataFrame, columns=HISTOGRAM_COLUMNS, bins: int = 30) -> DataFrame:
    """Equal-width histograms of finite values per column, empty bins included."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                         finite_or_null(F.col(c).cast("double")).alias("value"))
                                for c in columns]))
    long = df.select(stack.alias("kv")).select("kv.feature", "kv.value").where(F.col("value").isNotNull())
    return equal_width_histogram(long, ["feature"], "value", bins)


def risk_rate_by_segment(df: DataFrame, segment: str = "customer_segment", label: str = LABEL) -> DataFrame:
    return (df.groupBy(segment).agg(F.count(F.lit(1)).alias("accounts"), F.avg(label).alias("risk_rate"))
            .orderBy(F.desc("risk_rate"), F.asc_nulls_first(segment)))


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task and ordered pair of columns: rows with both values, and the sums of x, x * x and x * y over them."""
    sums = None
    for batch in batches:
        rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
        there = np.isfinite(rows)
        rows, there = np.where(there, rows, 0.0), there.astype(float)
        found = np.stack((there.T @ there, rows.T @ there, (rows * rows).T @ there, rows.T @ rows))
        sums = found if sums is None else sums + found
    if sums is not None:
        n, x, xx, xy = (part.ravel() for part in sums)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n), pa.array(x), pa.array(xx), pa.array(xy)],
                                         ["pair", "n", "x", "xx", "xy"])


def pair_correlations(df: DataFrame, columns) -> DataFrame:
    """``rows`` and Pearson's ``r`` of every ordered pair (``column_a``, ``column_b``).

    Only rows count where both values are present and finite.  ``r`` is null with
    fewer than two of them or where a column is constant on them.
    """
    columns = list(columns)
    clean = df.select(*[finite_or_null(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(columns)])
    # Values are taken from their column's mean, so that large values don't swallow small differences.
    means = clean.agg(*[F.avg(c).alias(c) for c in clean.columns]).first()
    centred = clean.select(*[(F.col(c) - F.lit(means[c] or 0.0)).alias(c) for c in clean.columns])
    sums = centred.mapInArrow(_pair_sums, "pair long, n double, x double, xx double, xy double")
    sums = sums.groupBy("pair").agg(*[F.sum(c).alias(c) for c in ("n", "x", "xx", "xy")])
    width = len(columns)
    names = [(i * width + j, j * width + i, a, b) for i, a in enumerate(columns) for j, b in enumerate(columns)]
    names = df.sparkSession.createDataFrame(names, "pair long, mirrored long, column_a string, column_b string")
    # One row per pair of columns on every side.
    other = sums.select(F.col("pair").alias("mirrored"), F.col("x").alias("y"), F.col("xx").alias("yy"))
    pairs = names.join(sums, "pair", "left").join(other, "mirrored", "left")
    n = F.col("n")
    spread_x, spread_y = (F.col(f"{c}{c}") - F.col(c) * F.col(c) / n for c in "xy")
    together = F.col("xy") - F.col("x") * F.col("y") / n
    # What is left of a constant column's squares is rounding.
    varied = (spread_x > F.col("xx") * 1e-13) & (spread_y > F.col("yy") * 1e-13)
    r = F.when(F.col("column_a") == F.col("column_b"), F.lit(1.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together / F.sqrt(spread_x * spread_y))))
    return pairs.select("column_a", "column_b", F.coalesce(n, F.lit(0)).cast("bigint").alias("rows"),
                        F.when(n >= 2, F.when(varied, r)).alias("r"))


def correlation_matrix(df: DataFrame, columns=NUMERIC_COLUMNS + (LABEL,)) -> DataFrame:
    """Pearson's r of every ordered pair of columns."""
    return pair_correlations(df, columns).select("column_a", "column_b", "r")


def top_risk_indicators(corr: DataFrame, label: str = LABEL) -> DataFrame:
    """Columns ranked by absolute correlation with the label; ties by name, null last."""
    pairs = corr.where((F.col("column_b") == label) & (F.col("column_a") != label))
    w = Window.orderBy(F.desc_nulls_last(F.abs("r")), F.asc("column_a"))
    # One row per account column.
    return pairs.select(F.row_number().over(w).cast("int").alias("rank"), F.col("column_a").alias("feature"),
                        F.col("r").alias("correlation"))

"""Positions, running sums and next-row values in a global order, computed in parallel.

A window partitioned only by a group key sends a whole group to one task, and
an unpartitioned window sends the whole table.  Instead rows are cut into
buckets by a key in [0, 1] that is monotone in the order (a uniform hash draw,
or a probability).  Per-bucket totals form a small table whose running sums
give each bucket's offset; the window then runs inside each (group, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.operators.planning import materialize_small

DEFAULT_BUCKETS = 1024


def ordered_scan(df: DataFrame, group_cols, bucket_key: Column, order_cols, sums=(), leads=(),
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_pos`` (1-based position in the group), ``_before_<c>`` and ``_next_<c>``.

    ``order_cols`` are ascending sort expressions giving a total order within a
    group; ``bucket_key`` must be non-decreasing along that order.  ``_before_c``
    sums ``c`` over the rows before this one; ``_next_c`` is ``c`` on the next
    row (null on the last).
    """
    group_cols = list(group_cols)
    sums, leads = list(sums), list(leads)
    bucket = F.least(F.greatest(F.floor(bucket_key * F.lit(buckets)), F.lit(0)),
                     F.lit(buckets - 1)).cast("int")
    x = df.withColumn("_bucket", bucket)
    aggs = [F.count(F.lit(1)).alias("_t_n")] + [F.sum(c).alias(f"_t_{c}") for c in sums]
    if leads:
        aggs.append(F.min_by(F.struct(*[F.col(c).alias(c) for c in leads]),
                             F.struct(*order_cols)).alias("_t_first"))
    totals = x.groupBy(*group_cols, "_bucket").agg(*aggs)
    wt = Window.partitionBy(*group_cols).orderBy("_bucket")
    before = wt.rowsBetween(Window.unboundedPreceding, -1)
    offs = [F.coalesce(F.sum("_t_n").over(before), F.lit(0)).alias("_off_n")]
    offs += [F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums]
    if leads:
        offs.append(F.lead("_t_first").over(wt).alias("_next_first"))
    renamed = [F.col(g).alias(f"_g_{i}") for i, g in enumerate(group_cols)]
    offsets = totals.select(*renamed, F.col("_bucket").alias("_ob"), *offs)
    offsets = materialize_small(offsets)
    cond = F.col("_bucket") == F.col("_ob")
    for i, g in enumerate(group_cols):
        cond = cond & F.col(f"`{g}`").eqNullSafe(F.col(f"_g_{i}"))
    joined = x.join(offsets, cond)
    joined = joined.drop("_ob", *[f"_g_{i}" for i in range(len(group_cols))])
    wb = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    prev = wb.rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.col("*"), (F.col("_off_n") + F.row_number().over(wb)).alias("_pos")]
    cols += [(F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(prev), F.lit(0))).alias(f"_before_{c}")
             for c in sums]
    cols += [F.coalesce(F.lead(c).over(wb), F.col("_next_first")[c]).alias(f"_next_{c}") for c in leads]
    out = joined.select(*cols)
    helper = ["_bucket", "_off_n", "_next_first"] + [f"_off_{c}" for c in sums]
    return out.drop(*[h for h in helper if h in out.columns])


def keyed_positions(df: DataFrame, group_cols, draw: Column, tiebreak=None,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Number the rows of each group 1..n in the order of a uniform draw in [0, 1).

    Identical rows share a draw and sit next to each other, so which copy gets
    which number never changes the result.  Adds ``_pos``.
    """
    x = df.withColumn("_draw", draw)
    tiebreak = list(tiebreak if tiebreak is not None else df.columns)
    order = [F.col("_draw")] + [F.col(f"`{c}`") for c in tiebreak]
    return ordered_scan(x, group_cols, F.col("_draw"), order, buckets=buckets).drop("_draw")

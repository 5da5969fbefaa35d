"""Laws of the keyed splits, samples, ids and perturbations."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from churnwatch.columns import ACCOUNT_COLUMNS
from churnwatch.operators import sampling
from churnwatch.sources.tables import Tables


def _sorted(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


def test_split_sizes_and_partition_independence(spark, sf001):
    acc = Tables(spark, sf001).accounts_as_stored()
    a = sampling.stratified_split(acc)
    b = sampling.stratified_split(acc.repartition(7).orderBy(F.rand(5)))
    counts = {(r["risk_label"], r["split"]): r["count"] for r in a.groupBy("risk_label", "split").count().collect()}
    for label in (0, 1):
        n = sum(v for (lab, _), v in counts.items() if lab == label)
        assert abs(counts[(label, "test")] - 0.2 * n) <= 1
        assert abs(counts[(label, "validation")] - 0.2 * n) <= 1
    assert a.count() == acc.count()
    assert _sorted(a.collect()) == _sorted(b.collect())
    other = sampling.stratified_split(acc, seed=7)
    assert _sorted(other.collect()) != _sorted(a.collect())


def test_sample_unlabelled(spark, sf001):
    acc = Tables(spark, sf001).accounts_as_stored()
    s = sampling.sample_unlabelled(acc, rows=750, seed=2026)
    rows = s.collect()
    assert len(rows) == 750 and "risk_label" not in s.columns
    assert sorted(r["customer_id"] for r in rows) == [f"NEW-{i:06d}" for i in range(1, 751)]
    again = sampling.sample_unlabelled(acc.repartition(3), rows=750, seed=2026)
    assert _sorted(s.collect()) == _sorted(again.collect())
    source = acc.select(*ACCOUNT_COLUMNS)
    assert s.select(*ACCOUNT_COLUMNS).exceptAll(source).count() == 0
    assert sampling.sample_unlabelled(acc.limit(10), rows=750).count() == 10


def test_upload_ids_are_gapless_per_batch(spark, sf001):
    batches = Tables(spark, sf001).scoring_batches()
    out = sampling.assign_upload_ids(batches)
    assert out.count() == batches.count() and out.where(F.col("customer_id").isNull()).count() == 0
    nulls = batches.where(F.col("customer_id").isNull()).groupBy("batch_id").count()
    ids = (out.where(F.col("customer_id").startswith("UPLOAD-"))
           .join(batches.where(F.col("customer_id").startswith("UPLOAD-")).select("batch_id").distinct(),
                 "batch_id", "left_anti")
           .groupBy("batch_id").agg(F.count("*").alias("n"), F.count_distinct("customer_id").alias("d"),
                                    F.max(F.substring("customer_id", 8, 20).cast("int")).alias("mx")))
    got = {r["batch_id"]: (r["n"], r["d"], r["mx"]) for r in ids.collect()}
    for r in nulls.collect():
        assert got[r["batch_id"]] == (r["count"], r["count"], r["count"])
    assert sampling.new_ids("UPLOAD-", F.lit(1234567)) is not None
    assert spark.range(1).select(sampling.new_ids("UPLOAD-", F.lit(1234567))).first()[0] == "UPLOAD-1234567"


def _within_four_sigma(hits, n, p):
    return abs(hits / n - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_null_and_drift_rates(spark, sf001):
    acc = Tables(spark, sf001).accounts_as_stored()
    out = sampling.inject_nulls(acc)
    for c, rate in sampling.NULL_RATES.items():
        before = acc.where(F.col(c).isNotNull()).count()
        after = out.where(F.col(c).isNotNull()).count()
        assert _within_four_sigma(before - after, before, rate), c
    batches = Tables(spark, sf001).scoring_batches()
    shifted = sampling.inject_drift(batches)
    n = shifted.count()
    hits = shifted.where("shifted").count()
    assert _within_four_sigma(hits, n, 0.28)
    moved = shifted.where("shifted").agg(F.min("satisfaction_score"), F.max("satisfaction_score"),
                                         F.min("product_usage_score")).first()
    assert moved[0] >= 1.0 and moved[1] <= 5.0 and moved[2] >= 1.0


def test_quantile_label_share(spark, sf001):
    acc = Tables(spark, sf001).accounts()
    labelled = sampling.quantile_label(sampling.rule_risk_score(acc))
    n = labelled.count()
    ones = labelled.where("new_label = 1").count()
    assert abs(ones - 0.2 * n) <= 1
    exact = sampling.quantile_label(sampling.rule_risk_score(acc), noise=0.0)
    assert exact.where("signal <> score").count() == 0


def test_class_weights_sum(spark, sf001):
    acc = Tables(spark, sf001).accounts()
    w = sampling.class_weights(acc).collect()
    assert sum(r["rows"] * r["weight"] for r in w) == acc.count()

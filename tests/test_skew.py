"""Reports and ids when one batch holds about a third of all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnwatch.operators import reports, sampling
from churnwatch.sources.tables import Tables


def _hot(df):
    """Move about a third of the rows into one batch, keeping every other value."""
    hot = (F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % 3) == 0
    return df.withColumn("batch_id", F.when(hot, F.lit("hot-batch")).otherwise(F.col("batch_id")))


def test_top_accounts_and_bands_on_a_hot_batch(spark, sf001):
    scores = _hot(Tables(spark, sf001).risk_scores().withColumn("scoring_run", F.lit(1).cast("bigint")))
    rows = scores.select("batch_id", "customer_id", "risk_probability").collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch_id"], []).append((-r["risk_probability"], r["customer_id"]))
    assert len(by_batch["hot-batch"]) > len(rows) / 4
    top = reports.top_risk_accounts(scores, 25).collect()
    got = {}
    for r in top:
        got.setdefault(r["batch_id"], []).append((r["rank"], -r["risk_probability"], r["customer_id"]))
    for batch, items in by_batch.items():
        expected = sorted(items)[:25]
        assert [(p, c) for _, p, c in sorted(got[batch])] == expected, batch
    bands = {(r["batch_id"], r["risk_category"]): r["accounts"] for r in reports.band_distribution(scores).collect()}
    hot = [p for b, p in ((r["batch_id"], r["risk_probability"]) for r in rows) if b == "hot-batch"]
    assert bands[("hot-batch", "high")] == sum(1 for p in hot if p >= 0.65)
    assert bands[("hot-batch", "low")] == sum(1 for p in hot if p < 0.35)


def test_upload_ids_on_a_hot_batch(spark, sf001):
    uploads = _hot(Tables(spark, sf001).scoring_batches())
    out = sampling.assign_upload_ids(uploads, seed=3).where(F.col("batch_id") == "hot-batch")
    missing = uploads.where((F.col("batch_id") == "hot-batch") & F.col("customer_id").isNull()).count()
    ids = sorted(r[0] for r in out.where(F.col("customer_id").startswith("UPLOAD-"))
                 .join(uploads.where(F.col("customer_id").startswith("UPLOAD-")).select("customer_id"),
                       "customer_id", "left_anti").select("customer_id").collect())
    assert missing > 100
    assert ids == [f"UPLOAD-{i:06d}" for i in range(1, missing + 1)]

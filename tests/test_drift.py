"""PSI rules on small tables: identity, the eight accounts with one more ticket, known shares."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnwatch.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from churnwatch.operators import drift
from tests.fixtures import accounts_df, eight_accounts, eight_rows, with_changes


def _psi(df):
    return {r["feature"]: r["psi_score"] for r in df.collect()}


def test_table_against_itself_is_zero(spark, sf001):
    from churnwatch.sources.tables import Tables
    acc = Tables(spark, sf001).accounts()
    edges = drift.fit_numeric_edges(acc, NUMERIC_COLUMNS)
    assert all(abs(v) < 1e-12 for v in _psi(drift.numeric_psi(acc, edges)).values())
    assert all(abs(v) < 1e-12 for v in _psi(drift.categorical_psi(acc, acc)).values())


def test_one_more_ticket(spark):
    base = eight_accounts(spark)
    cur = base.withColumn("support_ticket_count", F.col("support_ticket_count") + 1)
    edges = drift.fit_numeric_edges(base, NUMERIC_COLUMNS)
    assert edges["support_ticket_count"].inner == pytest.approx([1.4, 2.8, 4.1, 4.8, 5.5, 6.2, 6.9, 8.8, 11.2])
    assert edges["support_ticket_count"].base_counts == [1, 1, 1, 0, 1, 1, 0, 1, 1, 1]
    psi = _psi(drift.numeric_psi(cur, edges))
    assert psi["support_ticket_count"] == pytest.approx(1.553640, abs=1e-6)
    assert all(v == pytest.approx(0.0, abs=1e-12) for k, v in psi.items() if k != "support_ticket_count")
    assert all(v == 0.0 for v in _psi(drift.categorical_psi(base, cur)).values())


def test_known_category_shares(spark):
    base_counts = {"annual": 4065, None: 107, "monthly": 3044, "multi_year": 1784}
    cur_counts = {"annual": 330, None: 9, "monthly": 261, "multi_year": 150}

    def table(counts):
        rows = [(k,) for k, n in counts.items() for _ in range(n)]
        return spark.createDataFrame(rows, "contract_type string")

    psi = _psi(drift.categorical_psi(table(base_counts), table(cur_counts), ["contract_type"]))
    assert psi["contract_type"] == pytest.approx(0.0006008802891043156, rel=1e-9)


def test_fallback_edges_and_constant_baseline(spark):
    rows = [with_changes(eight_rows()[0], customer_id=f"B{i}", previous_escalations=0 if i < 15 else 1,
                         failed_interactions=3) for i in range(20)]
    base = accounts_df(spark, rows)
    edges = drift.fit_numeric_edges(base, ["previous_escalations", "failed_interactions"])
    e = edges["previous_escalations"]
    assert e.fallback and e.inner == [0.5]
    assert not edges["failed_interactions"].usable
    cur = base.withColumn("failed_interactions", F.lit(9).cast("bigint"))
    assert _psi(drift.numeric_psi(cur, edges))["failed_interactions"] == 0.0
    empty = base.withColumn("previous_escalations", F.lit(None).cast("bigint"))
    assert _psi(drift.numeric_psi(empty, edges))["previous_escalations"] == 0.0


def test_one_sided_category_and_zero_mean(spark):
    base = eight_accounts(spark)
    cur = base.withColumn("region", F.lit("Antarctica")).withColumn("previous_escalations", F.lit(1).cast("bigint"))
    shift = {(r["feature"], r["category"]): r for r in drift.category_shift(base, cur, ["region"]).collect()}
    assert shift[("region", "Antarctica")]["reference_value"] == 0.0
    assert shift[("region", "Europe")]["current_value"] == 0.0
    expected = sum((c - b) * math.log(c / b) for c, b in [(1.0, 1e-6), (1e-6, 3 / 8), (1e-6, 2 / 8), (1e-6, 2 / 8),
                                                         (1e-6, 1 / 8)])
    assert shift[("region", "Antarctica")]["psi_score"] == pytest.approx(expected, rel=1e-12)
    zero = base.withColumn("previous_escalations", F.lit(0).cast("bigint"))
    means = {r["feature"]: r for r in drift.mean_shift(zero, cur).collect()}
    assert means["previous_escalations"]["percent_change"] is None


def test_drift_by_batch_matches_single_batch(spark):
    base = eight_accounts(spark)
    b1 = base.withColumn("batch_id", F.lit("b1"))
    b2 = base.withColumn("support_ticket_count", F.col("support_ticket_count") + 1).withColumn("batch_id", F.lit("b2"))
    by = {(r["batch_id"], r["feature"]): r["psi_score"]
          for r in drift.drift_by_batch(base, b1.unionByName(b2)).collect()}
    assert len(by) == 2 * (len(NUMERIC_COLUMNS) + len(CATEGORICAL_COLUMNS))
    assert by[("b2", "support_ticket_count")] == pytest.approx(1.553640, abs=1e-6)
    assert by[("b1", "support_ticket_count")] == pytest.approx(0.0, abs=1e-12)


def test_free_spellings_are_compared_in_full(spark):
    # Made-up regions: 50,000 spellings, every second of them twice as frequent in the batch.
    rows = spark.range(50_000).select(F.format_string("region %d", "id").alias("region"), "id")
    twice = rows.select("region", F.explode(F.sequence(F.lit(0), F.col("id") % 2)).alias("copy"))
    low, high = 1 / 75_000, 2 / 75_000
    expected = 25_000 * sum((x - 1 / 50_000) * math.log(x / (1 / 50_000)) for x in (low, high))
    assert _psi(drift.categorical_psi(rows, twice, ["region"]))["region"] == pytest.approx(expected, rel=1e-9)
    base = drift.fit_drift_baseline(rows.select("region"), [], ["region"])
    counts = drift.long_counts(twice.withColumn("batch_id", F.lit("b")), base.edges, base.categorical, ["batch_id"])
    sizes = spark.createDataFrame([("b", 75_000)], "batch_id string, current_rows long")
    assert drift.drift_rows(counts, base, ["batch_id"], sizes).first()["psi_score"] == pytest.approx(expected, rel=1e-9)

"""Equal rows are drawn one by one, on any partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnwatch.operators import sampling
from churnwatch.sources.tables import Tables


@pytest.fixture(scope="module")
def copies(spark, sf0001):
    """One account 400 times."""
    one = Tables(spark, sf0001).accounts().where("monthly_spend is not null and region is not null").limit(1)
    rows = one.collect()
    return spark.createDataFrame(rows * 400, one.schema)


def test_copies_are_numbered_in_parts(spark, copies, monkeypatch):
    monkeypatch.setattr(sampling, "_COPIES_PER_TASK", 30)
    numbered = sampling.number_copies(copies).select("_copy").collect()
    assert sorted(r["_copy"] for r in numbered) == list(range(400))


def test_copies_get_draws_of_their_own(copies):
    split = {r["split"]: r["count"] for r in sampling.stratified_split(copies).groupBy("split").count().collect()}
    assert split == {"train": 240, "validation": 80, "test": 80}
    blanked = sampling.inject_nulls(copies, {"region": 0.5}).where(F.col("region").isNull()).count()
    shifted = sampling.inject_drift(copies, share=0.5).where("shifted").count()
    assert 140 < blanked < 260 and 140 < shifted < 260
    assert sampling.sample_unlabelled(copies, rows=100).count() == 100


def test_draws_do_not_depend_on_partitions(copies):
    a, b = (sampling.inject_drift(x).groupBy("support_ticket_count", "shifted").count() for x in (copies, copies.repartition(7)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_unique_rows_are_not_numbered_twice(spark, copies):
    # 400 equal rows and 3,000 rows that differ from each other.
    rows = copies.select("customer_id", "region").unionAll(spark.range(3000).selectExpr("cast(id as string)", "null"))
    numbered = sampling.number_copies(rows)
    assert numbered.count() == 3400 and numbered.where("region is null and _copy = 0").count() == 3000
    assert numbered.distinct().count() == 3400


def test_labels_draw_noise_for_every_copy(copies):
    rows = sampling.quantile_label(copies.withColumn("score", F.lit(1.0))).collect()
    assert len({r["signal"] for r in rows}) == 400 and sum(r["new_label"] for r in rows) == 80


def test_many_computed_columns_are_planned_quickly(spark):
    df = spark.range(40).select(*[F.when(F.col("id") > c, F.col("id") % 2).cast("double").alias(f"c{c}") for c in range(100, 122)])
    numbered = sampling.number_copies(df)
    # All rows are equal, as every column is null.
    assert sorted(r["_copy"] for r in numbered.collect()) == list(range(40))


def test_small_and_large_samples_take_the_same_rows(spark, sf0001, monkeypatch):
    accounts = Tables(spark, sf0001).accounts()
    accounts = accounts.unionByName(accounts.limit(50))
    small = sampling.sample_unlabelled(accounts, rows=200).collect()
    monkeypatch.setattr(sampling, "_SAMPLE_PER_TASK", 0)
    large = sampling.sample_unlabelled(accounts, rows=200).collect()
    assert len(small) == 200 and sorted(map(str, small)) == sorted(map(str, large))

"""Account histories: late and repeated uploads correct the versions already written."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from churnwatch.columns import ACCOUNT_COLUMNS
from churnwatch.operators.history import update_history
from churnwatch.sources.tables import Tables


def _rows(df):
    return sorted(map(str, df.collect()))


def test_late_upload_corrects_written_versions(spark, sf0001, tmp_path):
    uploads = Tables(spark, sf0001).scoring_batches()
    late = F.col("received_at") > F.col("as_of") + F.expr("interval 2 days")
    assert uploads.where(late).count() > 0
    whole = _rows(update_history(uploads, str(tmp_path / "whole")))
    update_history(uploads.where(~late), str(tmp_path / "parts"))
    update_history(uploads.where(late), str(tmp_path / "parts"))
    # The same upload once more changes nothing.
    assert _rows(update_history(uploads.where(late), str(tmp_path / "parts"))) == whole


def test_versions_join_equal_snapshots_and_leave_no_gaps(spark, sf0001, tmp_path):
    # Made-up weekly usage scores of one account, with a missing one, out of order.
    weeks = [(1, 5.0), (2, 5.0), (3, None), (4, None), (5, 5.0), (6, float("nan")), (7, 7.0)]
    random.Random(1).shuffle(weeks)
    row = Tables(spark, sf0001).scoring_batches().limit(1).drop("product_usage_score", "customer_id", "as_of")
    usage = spark.createDataFrame(weeks, "week int, product_usage_score double").crossJoin(row).select(
        F.lit("CUST-1").alias("customer_id"), F.make_timestamp(F.lit(2026), F.lit(1), "week", F.lit(0), F.lit(0), F.lit(0)).alias("as_of"),
        "received_at", *ACCOUNT_COLUMNS)
    found = update_history(usage, str(tmp_path / "h")).orderBy("version").collect()
    assert [(r["version"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["snapshots"], r["product_usage_score"])
            for r in found] == [(1, 1, 3, 2, 5.0), (2, 3, 5, 2, None), (3, 5, 6, 1, 5.0), (4, 6, 7, 1, None), (5, 7, None, 1, 7.0)]


def test_history_without_uploads_is_empty(spark, sf0001, tmp_path):
    assert update_history(Tables(spark, sf0001).scoring_batches().where("false"), str(tmp_path / "h")).count() == 0

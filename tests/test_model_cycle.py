"""From training to scoring: the promoted champion is the model that later jobs load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from churnwatch.plans import  training
from churnwatch.sources.sinks import write_partitions
from churnwatch.sources.tables import read_stored


def test_stored_tables_keep_their_types_and_errors(spark, tmp_path):
    table = str(tmp_path / "scores")
    schema = "batch_id string, value int"
    assert read_stored(spark, table, schema).count() == 0
    write_partitions(spark.createDataFrame([("007", 1)], schema), table, "batch_id")
    assert [tuple(r) for r in read_stored(spark, table, schema).select("batch_id", "value").collect()] == [("007", 1)]
    broken = tmp_path / "broken.parquet"
    broken.write_text("no parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_stored(spark, str(broken), schema).agg(F.count("value")).collect()

"""Reading and writing tables: CSV by column name, partitioned splits, JSON records, missing paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnwatch.columns import LABELLED_COLUMNS
from churnwatch.sources.sinks import  write_partitions, write_table
from churnwatch.sources.tables import load_accounts
from tests.fixtures import eight_accounts


def test_csv_is_read_by_name_with_missing_tokens(spark, tmp_path):
    path = tmp_path / "accounts.csv"
    header = list(reversed(LABELLED_COLUMNS)) + ["note"]
    rows = []
    for i in range(3):
        values = {c: "1" for c in LABELLED_COLUMNS}
        values.update(customer_id=f"C{i}", contract_type="monthly", region="Europe", customer_segment="SMB",
                      renewal_status="not_due", risk_label=str(i % 2), monthly_spend=["NA", "3.0", "nan"][i],
                      account_age_months="12.0")
        values["note"] = "made up"
        rows.append(",".join(values[c] for c in header))
    path.write_text(",".join(header) + "\n" + "\n".join(rows) + "\n")
    df = load_accounts(spark, str(path))
    assert df.columns[:20] == list(LABELLED_COLUMNS) and df.columns[20] == "note"
    got = {r["customer_id"]: r for r in df.collect()}
    assert got["C0"]["monthly_spend"] is None and got["C1"]["monthly_spend"] == 3.0
    assert got["C2"]["monthly_spend"] is None and got["C0"]["account_age_months"] == 12
    assert dict(df.dtypes)["risk_label"] == "int"


def test_missing_path_names_it(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        load_accounts(spark, str(tmp_path / "nowhere.parquet"))


def test_csv_and_partitioned_round_trips(spark, tmp_path):
    df = eight_accounts(spark).withColumn("split", F.when(F.col("risk_label") == 1, "test").otherwise("train"))
    write_table(df, str(tmp_path / "csv"), fmt="csv")
    back = load_accounts(spark, str(tmp_path / "csv"), fmt="csv")
    assert back.drop("split").exceptAll(eight_accounts(spark)).count() == 0
    write_table(df, str(tmp_path / "splits"), partition_by="split")
    again = df.where("split = 'test'").withColumn("monthly_spend", F.lit(1.0))
    write_partitions(again, str(tmp_path / "splits"), "split")
    stored = spark.read.parquet(str(tmp_path / "splits"))
    assert stored.where("split = 'train'").count() == 5
    assert stored.where("split = 'test'").agg(F.max("monthly_spend")).first()[0] == 1.0

"""CSV files as other tools write them: quoted texts, any column order, unreadable records, repeated imports."""

from __future__ import annotations

import csv
from datetime import datetime

from pyspark.sql import functions as F

from churnwatch.sources.sinks import write_table
from churnwatch.sources.tables import read_csv
from churnwatch.sources.uploads import UPLOAD_TYPES, import_uploads, unreadable_records

# Made up for the test: texts that a reader can split or change by mistake.
TEXTS = ['say "hi", ok', "two\nlines", 'a "quoted\nline", with all', "  spaced  ", "back\\slash", '"', "plain", "Ünï"]


def test_texts_survive_other_tools_in_both_directions(spark, tmp_path):
    with open(tmp_path / "in.csv", "w", newline="") as f:
        csv.writer(f).writerows([["id", "text"], *enumerate(TEXTS)])
    rows = read_csv(spark, str(tmp_path / "in.csv"))
    assert [r["text"] for r in rows.orderBy(F.col("id").cast("int")).collect()] == TEXTS
    write_table(rows.coalesce(1), str(tmp_path / "out"), "csv")
    (part,) = (tmp_path / "out").glob("part-*.csv")
    with open(part, newline="") as f:
        assert sorted(csv.reader(f)) == sorted([["id", "text"], *([str(k), t] for k, t in enumerate(TEXTS))])


def _upload(path, names, records):
    with open(path, "w", newline="", encoding="utf-8-sig" if "week2" in str(path) else "utf-8") as f:
        csv.writer(f).writerows([names, *([r.get(c, "") for c in names] for r in records)])


def test_files_bind_by_name_and_replace_their_own_rows(spark, tmp_path):
    folder, table, names = tmp_path / "in", str(tmp_path / "table"), list(UPLOAD_TYPES)
    folder.mkdir()
    first = [{"batch_id": "w1", "customer_id": f"C{k}", "renewal_due_days": "12.0", "monthly_spend": ["inf", "NaN", "NA", "null", "1e3", "-2", "", "0.5"][k],
              "region": " west ", "as_of": "2026-01-05 00:00:00", "account_notes": t} for k, t in enumerate(TEXTS)]
    _upload(folder / "week1.csv", names, first)
    _upload(folder / "week2.csv", ["unknown", *reversed(names)], [{"batch_id": "w2", "customer_id": "D", "account_age_months": "7", "unknown": "x"}] * 2)
    got = import_uploads(spark, str(folder), table)
    assert got.dtypes == list(UPLOAD_TYPES.items())
    rows = {r["customer_id"]: r for r in got.where("batch_id = 'w1'").collect()}
    assert [rows[f"C{k}"]["account_notes"] for k in range(len(TEXTS))] == TEXTS
    assert [rows[f"C{k}"]["monthly_spend"] for k in range(len(TEXTS))] == [float("inf"), None, None, None, 1000, -2, None, 0.5]
    assert {(r["renewal_due_days"], r["region"], r["as_of"], r["contract_type"]) for r in rows.values()} == {(12, " west ", datetime(2026, 1, 5), None)}
    assert [(r["customer_id"], r["account_age_months"]) for r in got.where("batch_id = 'w2'").collect()] == [("D", 7)] * 2
    assert unreadable_records(spark, table).isEmpty()

    before = sorted(map(str, got.collect()))
    assert sorted(map(str, import_uploads(spark, str(folder), table).collect())) == before
    _upload(folder / "week1.csv", names, [])
    assert {r["batch_id"] for r in import_uploads(spark, str(folder), table).collect()} == {"w2"}


def test_unreadable_records_are_set_aside_unchanged(spark, tmp_path):
    bad = ['C1,x,"a ""b"",\nc"', "C2,12.5,half", "C3,1", "C4,1,a,", "C5,1,a,b,c", "C2,12.5,half"]
    (tmp_path / "week.csv").write_text("\n".join(["customer_id,renewal_due_days,account_notes", "C0,3,fine", *bad]) + "\n")
    got = import_uploads(spark, str(tmp_path / "week.csv"), str(tmp_path / "table"))
    assert [(r["customer_id"], r["renewal_due_days"], r["account_notes"]) for r in got.collect()] == [("C0", 3, "fine")]
    aside = unreadable_records(spark, str(tmp_path / "table")).collect()
    assert sorted(r["record"].strip("\n") for r in aside) == sorted(bad) and all(r["file"].endswith("week.csv") for r in aside)

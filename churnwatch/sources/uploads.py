"""Importing CSV uploads, as other tools write them, into one typed table.

Files may differ in the order of their columns and hold quoted texts with
commas, quotes and line breaks.  The table is partitioned by file, so that a file
that is imported again replaces its own rows and no others.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.columns import ACCOUNT_COLUMNS, ID, spark_type
from churnwatch.sources.sinks import write_partitions
from churnwatch.sources.tables import MISSING_CELLS, csv_options, open_quotes, read_stored

UPLOAD_TYPES = {"batch_id": "string", ID: "string", **{c: spark_type(c) for c in ACCOUNT_COLUMNS},
                "as_of": "timestamp", "received_at": "timestamp", "account_notes": "string"}
_STORED = ", ".join(f"`{c}` {t}" for c, t in UPLOAD_TYPES.items()) + ", is_header boolean, unreadable string, file string"
_RECORD = "_record"


def _layouts(spark: SparkSession, path: str) -> dict[tuple, list[str]]:
    """The files below ``path`` by their header and whether their records span lines.

    One scan of the lines finds both.  One row per file reaches Spark's driver, as with any file listing.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    placed = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                          F.monotonically_increasing_id().alias("row"))
    files = placed.groupBy("file").agg(
        F.min_by("value", F.struct("block", "row")).alias("header"),
        F.max(open_quotes("value")).alias("spans"))
    layouts: dict[tuple, list[str]] = {}
    for r in files.collect():
        names = tuple(next(csv.reader([r["header"].removeprefix("﻿")])))
        if len(set(names)) < len(names):
            raise ValueError(f"repeated column names in {r['file']}")
        layouts.setdefault((names, r["spans"]), []).append(r["file"])
    return layouts


def _cell(name: str) -> Column:
    return F.when(~F.col(f"`{name}`").isin(*MISSING_CELLS), F.col(f"`{name}`"))


def _typed(name: str) -> Column:
    """The cell in its column's type, or null if it does not fit."""
    if UPLOAD_TYPES[name] == "bigint":
        # Other tools write 12 as 12.0.
        number = _cell(name).try_cast("decimal(38,9)")
        return F.when(number == F.floor(number), number.try_cast("bigint"))
    return _cell(name).try_cast(UPLOAD_TYPES[name])


def _records(spark: SparkSession, names: tuple, spans: bool, files: list[str]) -> DataFrame:
    """The typed records of files with one header; ``unreadable`` holds the text of those that do not fit."""
    cells = ", ".join(f"`{c}` string" for c in names)
    options = csv_options(spans) | {"columnNameOfCorruptRecord": _RECORD, "columnPruning": False}
    known = [c for c in UPLOAD_TYPES if c in names]
    misfit = F.lit(False)
    for c in known:
        misfit = misfit | (_cell(c).isNotNull() & _typed(c).isNull())

    def read(schema: str) -> DataFrame:
        return spark.read.options(**options).schema(f"{schema}, `{_RECORD}` string").csv(files)

    def stored(rows: DataFrame) -> DataFrame:
        readable = F.col(_RECORD).isNull()
        columns = [F.when(readable, _typed(c) if c in known else F.lit(None)).cast(t).alias(c) for c, t in UPLOAD_TYPES.items()]
        return rows.select(*columns, F.lit(False).alias("is_header"), F.col(_RECORD).alias("unreadable"), F.col("_metadata.file_path").alias("file"))

    # Spark keeps a record's text only if its cells are too few or too many.
    rows = stored(read(cells).where(F.col(_RECORD).isNotNull() | ~misfit))
    # With one column more, records with the right number of cells have too few.
    again = read(f"{cells}, `_more` string").where(F.col(_RECORD).isNotNull() & misfit)
    even = F.from_csv(F.col(_RECORD), f"{cells}, `{_RECORD}` string", options)[_RECORD].isNull()
    return rows.unionAll(stored(again.where(even)))


def import_uploads(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Import every headed CSV file below ``path`` into ``table`` and return the table's readable records.

    Columns bind by name; those that the table lacks are left out, and absent
    ones become null.  Empty cells and the texts NA, NaN and null are missing.
    Other text stays as it is.  A record with too few or too many cells, or with
    a cell that its column's type can't hold, is set aside (``unreadable_records``).
    A header must stand in one line.
    """
    imported = None
    for (names, spans), files in sorted(_layouts(spark, path).items()):
        rows = _records(spark, names, spans, files)
        # A row for the file itself, so that a file without readable records replaces its earlier ones too.
        headers = spark.createDataFrame([(f,) for f in files], "file string").select(
            *[F.lit(None).cast(t).alias(c) for c, t in UPLOAD_TYPES.items()], F.lit(True).alias("is_header"),
            F.lit(None).cast("string").alias("unreadable"), "file")
        rows = rows.unionAll(headers)
        imported = rows if imported is None else imported.unionAll(rows)
    if imported is not None:
        write_partitions(imported, table, "file")
    return read_stored(spark, table, _STORED).where("not is_header and unreadable is null").select(*UPLOAD_TYPES)


def unreadable_records(spark: SparkSession, table: str) -> DataFrame:
    """(file, record) of all records that did not fit, with their text unchanged."""
    return read_stored(spark, table, _STORED).where("unreadable is not null").select("file", F.col("unreadable").alias("record"))

"""Reading the project's tables.

Tables are stored as one Parquet file or folder per table name under a root
folder.  Account tables are bound by column name and typed; NaN in a double
column means missing and is read as null.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwatch.columns import ACCOUNT_COLUMNS, ID, LABEL, spark_type
from churnwatch.functions import nan_to_null

MISSING_CELLS = ("", "NA", "NaN", "null")
_NA_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "n/a", "#N/A", "<NA>")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _is_missing(exc: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """What a job has written to ``path`` so far, or no rows where nothing is written yet.

    The schema also types the partition columns, so that a text such as ``007``
    stays a text.  Any other error than a missing path is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if not _is_missing(exc):
            raise
        return spark.createDataFrame([], schema)


def csv_options(spans_lines: bool = False) -> dict:
    """Spark's options for headed CSV as other tools write it: quotes inside quoted text are doubled."""
    return {"header": True, "quote": '"', "escape": '"', "multiLine": spans_lines}


def open_quotes(line: str) -> Column:
    """Whether a line has an odd number of quotes; the first line of a record that spans several always has."""
    return (F.length(line) - F.length(F.replace(F.col(line), F.lit('"'), F.lit("")))) % 2 == 1


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Headed CSV with every column as text, unless ``schema`` types them.

    Files whose records span lines are read by one task each, all others in blocks.
    """
    spans = not spark.read.text(path).where(open_quotes("value")).isEmpty()
    reader = spark.read.options(**csv_options(spans))
    return (reader.schema(schema) if schema else reader.option("inferSchema", False)).csv(path)


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    reader = spark.read
    try:
        if fmt == "csv":
            # Every column is read as text and typed by name afterwards.
            return read_csv(spark, path)
        return reader.format(fmt).load(path)
    except AnalysisException as exc:
        if _is_missing(exc):
            raise FileNotFoundError(f"table not found: {path}") from exc
        raise


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` as stored."""
    return _read(spark, table_path(root, name), "parquet")


def _typed(c: str, dtype: str, from_text: bool):
    col = F.col(f"`{c}`")
    if from_text:
        col = F.when(F.trim(col).isin(*_NA_TOKENS), F.lit(None)).otherwise(col)
        if dtype in ("bigint", "int"):
            # "3.0" is a valid count in a text file, so go through double.
            return col.cast("double").cast(dtype)
    if dtype == "double":
        return nan_to_null(col.cast("double"))
    return col.cast(dtype)


def type_account_columns(df: DataFrame, from_text: bool = False) -> DataFrame:
    """Bind the id, account columns and label by name and give them their types.

    The named columns present come first in table order, then every other
    column unchanged.  A named column that is absent is not invented.
    """
    named = [c for c in (ID,) + ACCOUNT_COLUMNS + (LABEL,) if c in df.columns]
    extra = [c for c in df.columns if c not in named]
    return df.select(*[_typed(c, spark_type(c), from_text).alias(c) for c in named],
                     *[F.col(f"`{c}`") for c in extra])


def load_accounts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read an account table (Parquet, or CSV with a header) by column name into typed columns.

    Fails with ``FileNotFoundError`` naming the path when it does not exist.
    NaN becomes null; infinities, negative values and text are kept as stored.
    """
    fmt = fmt or ("csv" if path.lower().rstrip("/").endswith(".csv") else "parquet")
    df = _read(spark, path, fmt)
    return type_account_columns(df, from_text=(fmt == "csv"))


def load_upload(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV upload by column name; rows get ids by their position if the file has none.

    Empty cells and the texts NA, NaN and null are missing; other text is kept
    as it is.  Ids are ``UPLOAD-`` and the row's number in the file, from 1.
    """
    raw = _read(spark, path, "csv")
    names = [c for c in (ID,) + ACCOUNT_COLUMNS if c in raw.columns]
    names += [c for c in raw.columns if c not in names]

    def value(c: str):
        text = F.when(~F.col(f"`{c}`").isin(*MISSING_CELLS), F.col(f"`{c}`"))
        dtype = spark_type(c)
        return (text if dtype == "string" else nan_to_null(text.cast("double")).cast(dtype)).alias(c)

    if ID in names:
        return raw.select(*map(value, names))
    # Row numbers rise within each block of a file, so a block needs only the number of rows before it.
    block = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_block")
    rows = raw.select(*map(value, names), block, F.monotonically_increasing_id().alias("_at"))
    blocks = rows.groupBy("_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_block")) - F.col("_rows")
    rows = rows.join(blocks.select("_block", "_first", before.alias("_before")), "_block")
    position = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return rows.select(F.format_string("UPLOAD-%06d", position).alias(ID), *[F.col(f"`{c}`") for c in names])


class Tables:
    """The tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def accounts(self) -> DataFrame:
        """The labelled account table, typed by name, NaN as null."""
        return load_accounts(self.spark, table_path(self.root, "risk_accounts"))

    def accounts_as_stored(self) -> DataFrame:
        """The labelled account table with values exactly as stored (NaN kept)."""
        return self.raw("risk_accounts")

    def scoring_batches(self) -> DataFrame:
        """Upload batches as stored; operators treat NaN as missing where it matters."""
        return self.raw("scoring_batches")

    def risk_scores(self) -> DataFrame:
        return self.raw("risk_scores")

    def eval_scores(self) -> DataFrame:
        return self.raw("eval_scores")

    def model_runs(self) -> DataFrame:
        return self.raw("model_runs")

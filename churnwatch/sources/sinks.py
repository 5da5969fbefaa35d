"""Writing result tables, split tables and metric records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwatch.sources.tables import csv_options, read_stored


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None,
                mode: str = "overwrite") -> None:
    """Write ``df`` to ``path``, replacing what is there (CSV gets a header, doubles quotes and keeps white space and microseconds)."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**csv_options(), timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(path)


def write_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace only the partitions present in ``df``; other partitions stay."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def append_new(df: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet; returns the whole table."""
    spark = df.sparkSession
    known = read_stored(spark, path, df.schema).select(key).distinct()
    append_table(df.join(known, key, "left_anti").select(*df.columns), path)
    return read_stored(spark, path, df.schema)


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a small record table (metrics, champion, summary) as JSON lines."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json_record(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)

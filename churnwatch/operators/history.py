"""The history of every account: which values held from when to when.

Uploads are snapshots of accounts.  The best row of every account and date is
kept in a log, to which late uploads add theirs.  The versions are derived
from the log, so that a late upload corrects those already written, and an
upload that is processed twice or out of order changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.columns import ACCOUNT_COLUMNS, ID, MEASURE_COLUMNS
from churnwatch.functions import nan_to_null
from churnwatch.sources.sinks import write_partitions
from churnwatch.sources.tables import read_stored

PARTS = 32
_PART = "part"


def best_snapshots(rows: DataFrame) -> DataFrame:
    """One row per account and ``as_of``: the one received last, then the one with the greatest values.

    Rows without an account id or a date belong to no history.
    """
    values = F.struct("received_at", *ACCOUNT_COLUMNS)
    known = rows.where(F.col(ID).isNotNull() & F.col("as_of").isNotNull())
    return known.groupBy(ID, "as_of").agg(F.max(values).alias("best")).select(ID, "as_of", "best.*")


def account_versions(snapshots: DataFrame) -> DataFrame:
    """Consecutive equal snapshots of an account joined into versions, numbered from 1.

    An account has one snapshot per date at most, so none outgrows a task.
    """
    by_time = Window.partitionBy(ID).orderBy("as_of")
    values = F.struct(*ACCOUNT_COLUMNS)
    rows = snapshots.withColumn("_at", F.row_number().over(by_time)).withColumn("_rows", F.count("*").over(Window.partitionBy(ID)))
    rows = rows.withColumn("_same", values.eqNullSafe(F.lag(values).over(by_time)))
    starts = rows.where(~F.col("_same"))
    until = F.coalesce(F.lead("_at").over(by_time), F.col("_rows") + 1)
    return starts.select(
        ID, F.row_number().over(by_time).cast("bigint").alias("version"), F.col("as_of").alias("valid_from"),
        F.lead("as_of").over(by_time).alias("valid_to"), (until - F.col("_at")).cast("bigint").alias("snapshots"), *ACCOUNT_COLUMNS)


def update_history(uploads: DataFrame, path: str, parts: int = PARTS) -> DataFrame:
    """Add uploads to the history at ``path`` and return all versions.

    Accounts are dealt into ``parts`` parts by their id; only parts with an uploaded
    account are derived anew.  A history keeps the number of parts that it began with.
    """
    spark = uploads.sparkSession
    clean = uploads.select(ID, "as_of", "received_at", *[
        nan_to_null(F.col(c)).alias(c) if c in MEASURE_COLUMNS else F.col(c) for c in ACCOUNT_COLUMNS])
    part = F.pmod(F.xxhash64(ID), F.lit(parts)).cast("int").alias(_PART)
    added = best_snapshots(clean).select("*", part)
    log, table = f"{path}/snapshots", f"{path}/versions"
    # Adding a snapshot twice does no harm, so a job that failed half-way can run again.
    added.hint("rebalance", _PART).write.mode("append").partitionBy(_PART).parquet(log)
    touched = [r[0] for r in clean.where(F.col(ID).isNotNull()).select(part).distinct().collect()]
    snapshots = best_snapshots(read_stored(spark, log, added.schema).where(F.col(_PART).isin(touched)))
    versions = account_versions(snapshots).select("*", part)
    write_partitions(versions.hint("rebalance", _PART), table, _PART)
    return read_stored(spark, table, versions.schema).drop(_PART)

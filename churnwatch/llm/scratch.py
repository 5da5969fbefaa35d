"""Intermediate tables of one job, written to the shared working folder.

A written table cuts the lineage: a lost executor costs a re-read, not a
recomputation.  Every job gets a fresh folder, and only tables that the job
wrote itself are removed.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnwatch.session import work_dir


# Removes a query's shuffle files as soon as it ends.  A stored table no longer needs them.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


class Scratch:
    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_dir(spark, job)
        self._written: dict[int, tuple[DataFrame, str]] = {}
        self._count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}"
        before = self.spark.conf.get(_CLEAN_UP, None)
        self.spark.conf.set(_CLEAN_UP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEAN_UP, before) if before else self.spark.conf.unset(_CLEAN_UP)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(stored)] = stored, path
        return stored

    def save_only(self, make: Callable[[], DataFrame]) -> DataFrame:
        """Save the table that ``make`` returns, and remove those that it saved on the way."""
        before = set(self._written)
        made = make()
        passing = [stored for key, (stored, _) in self._written.items() if key not in before]
        kept = self.save(made)
        for stored in passing:
            self.drop(stored)
        return kept

    def fetch(self, df: DataFrame) -> pa.Table:
        """The rows of a small table; shuffle files of its making go at once."""
        stored = self.save(df)
        rows = stored.toArrow()
        self.drop(stored)
        return rows

    def drop(self, stored: DataFrame) -> None:
        """Remove a table returned by ``save`` once nothing reads it any more."""
        _, path = self._written.pop(id(stored))
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(hadoop, True)

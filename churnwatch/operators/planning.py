"""A helper for small derived tables that a plan uses more than once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize_small(df: DataFrame) -> DataFrame:
    """Compute a derived statistics table once and keep it.

    Spark then knows its exact size in bytes, and broadcasts it in joins only
    below ``spark.sql.autoBroadcastJoinThreshold``.  Lost blocks are recomputed
    from the (short) lineage of the aggregate.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df

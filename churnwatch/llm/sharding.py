"""Splitting a corpus into equal shards that all have its mixture of sources.

Each source's documents get a random order, and a document's place is its rank
as a fraction of its source.  In the order of these fractions every stretch of
documents has the same mixture, so cutting it into equal parts gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.scratch import Scratch
from churnwatch.operators.ordering import keyed_positions, ordered_scan


def uniform_draw(seed: int, *columns: str):
    """A fixed number in [0, 1) for each value of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def interleaved_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                       source_col: str = "source", seed: int = 1) -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every document.

    Shards hold equally many documents, give or take one, numbered from 0
    without gaps.  ``size`` is the text's UTF-8 length plus 16 bytes; a null text
    counts as empty.  Documents without a source are a source of their own.
    Repeated rows, and rows without an id, get a slot each.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = scratch.save(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    (F.octet_length(text) + 16).cast("long").alias("size"),
                                    F.crc32(text.cast("binary")).alias("text_crc32")))
    sizes = rows.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("documents"))
    ranked = keyed_positions(rows, ["source"], uniform_draw(seed, "id", "text_crc32"))
    ranked = ranked.join(sizes, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    ranked = scratch.save(ranked.withColumn("fraction", (F.col("_pos") - 0.5) / F.col("documents")).drop("_pos"))
    order = [F.col("fraction"), F.xxhash64(F.lit(seed), "source"), F.col("source"), F.col("id"), F.col("text_crc32")]
    total = rows.count()
    placed = ordered_scan(ranked, [], F.col("fraction"), order).withColumn("at", F.col("_pos") - 1)
    placed = placed.withColumn("shard", F.expr(f"cast(at * {shards} div {max(total, 1)} as int)"))
    start = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("at") - start).alias("slot"))

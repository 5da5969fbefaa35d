"""Mixing sources to target weights by repeating and leaving out documents.

Every document gets a rate, its expected number of copies.  Rates are as close to
the corpus as possible, in relative entropy, while each source reaches its target
number of words and keeps the mean length of its documents.  One rate for all
documents of a source, its target divided by its size, meets both, so the
exponential tilt by length that Newton's method solves for is zero.  Rates are then rounded to
whole copies, longest documents first, so that rounding errors cancel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.llm.scratch import Scratch
from churnwatch.llm.sharding import uniform_draw
from churnwatch.llm.words import separators, text_buffer
from churnwatch.operators.ordering import keyed_positions

_CLOSE = 1e-9


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column(2))
        inside = ~separators(data)
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = offsets[offsets < len(data)]
        first[edges] = inside[edges]
        words = np.diff(np.searchsorted(np.flatnonzero(first), offsets))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(words), *batch.columns[3:]],
                                         ["id", "source", "size", *batch.schema.names[3:]])


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add each source's ``target`` to (source, source_size).

    Sources in the order of their names, null last, take the weights in turn and
    divide ``share`` times the corpus among them.  No target is above ``most``
    times the source; what is cut goes to the others by weight.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))).cast("int")
    rows = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
    rows = rows.withColumn("limit", most * F.col("source_size"))
    # Sources reach their limits in the order of limit by weight.
    every, order = Window.partitionBy(), Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("unit", left / weight_left)
    return rows.withColumn("target", F.least("limit", F.col("weight") * F.max("unit").over(every))).drop("unit", "limit", "weight")


def balanced_rates(lengths: DataFrame, targets: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``rate`` to (source, size, documents): the entropy-balanced copies of a document of that size."""
    moments = lengths.groupBy("source").agg(F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("size")).alias("words"))
    both = F.col("source").eqNullSafe(F.col("of"))
    solved = scratch.save(moments.join(targets.select(F.col("source").alias("of"), "target"), both).where("words > 0").select(
        "of", F.col("n").cast("double").alias("n"), (F.col("words") / F.col("n")).alias("mean"),
        (F.col("target") / F.col("words")).alias("ratio"), F.lit(0.0).alias("level"), F.lit(0.0).alias("tilt")))
    x = F.col("size") / F.col("mean") - 1
    rate = F.exp(F.col("level") + F.col("tilt") * x)
    while True:
        mass = F.col("documents") * rate
        sums = lengths.join(solved, both).groupBy("of", "n", "mean", "ratio", "level", "tilt").agg(
            F.sum(mass).alias("s0"), F.sum(mass * x).alias("s1"), F.sum(mass * x * x).alias("s2"))
        # The targets are n * ratio documents with a mean x of 0.
        d0, d1 = F.col("s0") - F.col("n") * F.col("ratio"), F.col("s1")
        ridge = F.col("s2") + 1e-9 * F.col("s0")
        bend = F.col("s0") * ridge - F.col("s1") ** 2
        moved = sums.select("of", "n", "mean", "ratio", (F.col("level") - (ridge * d0 - F.col("s1") * d1) / bend).alias("level"),
                            (F.col("tilt") - (F.col("s0") * d1 - F.col("s1") * d0) / bend).alias("tilt"),
                            (F.abs(d0) / F.col("n")).alias("error"))
        moved = scratch.save(moved)
        solved = moved.drop("error")
        if (moved.agg(F.max("error")).first()[0] or 0) < _CLOSE:
            break
    return lengths.join(solved, both, "left").select("source", "size", "documents", F.coalesce(rate, F.lit(1.0)).alias("rate"))


def _whole_copies(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one source's lengths, how many documents get a copy more than the rate's whole part."""
    rows = rows.sort_values("size", ascending=False)
    owed, extra = 0.0, []
    for size, documents, rate in zip(rows["size"], rows["documents"], rows["rate"]):
        part = rate - np.floor(rate + _CLOSE)
        owed += documents * part * size
        chosen = min(documents, max(0, round(owed / size))) if size else 0
        owed -= chosen * size
        extra.append(chosen)
    return rows.assign(extra=np.array(extra, np.int64), base=np.floor(rows["rate"] + _CLOSE).astype(np.int64))[
        ["source", "size", "base", "extra"]]


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1,
                carry: bool = False) -> DataFrame:
    """(id, size, source_size, target, copies, taken) of every document.

    ``size`` counts words, ``taken`` is the words that the mix takes, ``copies``
    times ``size``.  See ``source_targets`` for the targets.  The same input gives
    the same mix.  Documents without a source are a source of their own; texts
    without words are taken once.  Repeated rows are rounded each on its own.
    One task rounds a source, from one row per distinct length.  With ``carry``,
    each row also has its document's columns, as the struct ``document``: ids
    cannot lead back to repeated rows and rows without one.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    carried = ["document"] if carry else []
    # Without an id the text draws, or else all such rows would draw the same number.
    draw = F.when(F.col(id_col).isNull(), uniform_draw(seed, text_col)).otherwise(uniform_draw(seed, F.col(id_col).cast("long")))
    columns = docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
                          F.col(text_col).cast("string").alias("text"), draw.alias("draw"),
                          *[F.struct(*docs.columns).alias(c) for c in carried])
    schema = columns.select("id", "source", F.lit(0).cast("long").alias("size"), "draw", *carried).schema
    rows = scratch.save(columns.mapInArrow(_counted, schema))
    lengths = scratch.save(rows.groupBy("source", "size").agg(F.count("*").alias("documents")))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = scratch.save(source_targets(sizes, weights, share, most))
    rates = balanced_rates(lengths, targets, scratch)
    copies = scratch.save(rates.groupBy("source").applyInPandas(_whole_copies, "source string, size long, base long, extra long"))
    copies = copies.select(F.col("source").alias("s"), F.col("size").alias("z"), "base", "extra")
    ranked = keyed_positions(rows, ["source", "size"], F.col("draw"))
    taken = ranked.join(copies, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
    taken = taken.withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(
        F.col("base") + (F.col("_pos") <= F.col("extra")).cast("long")))
    targets = targets.withColumnRenamed("source", "t")
    return taken.join(targets, F.col("source").eqNullSafe(F.col("t"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
        *carried)

"""Linking near-duplicate embeddings with a neighbour graph.

The graph starts from vectors that stand next to each other when sorted by the
signs of random projections.  NN-descent then refines it: a vector's neighbours
are compared with each other, since neighbours of neighbours are likely
neighbours.  Where all neighbours of a vector are near duplicates, its list is
full and may grow.  A sample is compared with all vectors, and the search ends
when the graph connects nearly all near duplicates of the sampled vectors.  If it
does not get there, or if too few sampled vectors have near duplicates to tell,
all vectors of a label are compared in blocks.

Links lie within the connected components of the graph.  There they are counted
exactly, in blocks, so lists need not hold large groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.llm.components import connected_components
from churnwatch.llm.scratch import Scratch

_TABLES, _BITS = 4, 16
_BLOCK = 1024
# The audit needs so many sampled vectors with links, and takes no more than so many vectors to find them.
_TELLING, _MOST_AUDITED = 50, 10_000
_EDGE = "a long, b long, cosine double"


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1)


def _edges(a: list, b: list, cosines: list) -> pa.RecordBatch:
    parts = [np.concatenate(x) if x else np.zeros(0) for x in (a, b, cosines)]
    return pa.RecordBatch.from_arrays([pa.array(parts[0].astype(np.int64)), pa.array(parts[1].astype(np.int64)), pa.array(parts[2])],
                                      ["a", "b", "cosine"])


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """One batch for each run of equal keys in sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1 if len(keys) else np.zeros(0, int)
        for lo, hi in zip([0, *cuts], [*cuts, len(keys)]):
            if held and held[-1].column(key)[0].as_py() != keys[lo]:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.concat_batches(held)


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = []
        for x in batch.column("vector").to_pylist():
            x = np.array(x, float)
            x = x / np.abs(x).max()
            units.append(x / np.sqrt(x @ x))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(units, pa.list_(pa.float64()))], ["id", "label", "copies", "unit"])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size in np.unique(np.diff(batch.column("unit").offsets.to_numpy())).tolist():
            rows = batch.filter(pa.array(np.diff(batch.column("unit").offsets.to_numpy()) == size))
            planes = np.random.default_rng(size).standard_normal((size, _TABLES * _BITS))
            bits = (_matrix(rows.column("unit")) @ planes > 0).reshape(-1, _TABLES, _BITS)
            signs = bits @ (1 << np.arange(_BITS))
            for table in range(_TABLES):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), table, np.int32)), pa.array(signs[:, table].astype(np.int32)),
                                                  rows.column("id"), rows.column("label"), rows.column("unit")],
                                                 ["table", "signs", "id", "label", "unit"])


def _adjacent(width: int):
    """Compare every vector with the ``width`` vectors before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_of_label in _runs(batches, "label"):
            ids = run_of_label.column("id").to_numpy()
            table = run_of_label.column("table").to_numpy()
            units = _matrix(run_of_label.column("unit"))
            for step in range(1, min(width, len(ids) - 1) + 1):
                same = np.flatnonzero(table[step:] == table[:-step])
                yield _edges([ids[same]], [ids[same + step]], [np.einsum("ij,ij->i", units[same], units[same + step])])

    return run


def _local_join(best: int):
    """Compare the neighbours of each vector with each other; keep the ``best`` of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, cosines = [], [], []
        for around in _runs(batches, "pivot"):
            ids, units = around.column("id").to_numpy(), _matrix(around.column("unit"))
            near = units @ units.T
            np.fill_diagonal(near, -2)
            top = np.argsort(-near, axis=1)[:, : min(best, len(ids) - 1)]
            a.append(np.repeat(ids, top.shape[1]))
            b.append(ids[top].ravel())
            cosines.append(np.take_along_axis(near, top, 1).ravel())
            if len(a) >= 1000:
                yield _edges(a, b, cosines)
                a, b, cosines = [], [], []
        yield _edges(a, b, cosines)

    return run


def _linked(cell: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Which vectors of a cell link: those of its two blocks with each other, or those of its only one."""
    units, side = _matrix(cell.column("unit")), cell.column("side").to_numpy()
    linked = units @ units.T >= threshold
    np.fill_diagonal(linked, False)
    if side.min() != side.max():
        linked &= side[:, None] != side[None, :]
    return linked


def _join_links(threshold: float):
    """Links that connect whatever is connected within a cell, one per vector at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _runs(batches, "cell"):
            a, b = np.nonzero(np.triu(_linked(cell, threshold)))
            part = np.arange(len(cell))
            while (part[a] != part[b]).any():
                least = np.minimum(part[a], part[b])
                np.minimum.at(part, a, least)
                np.minimum.at(part, b, least)
            ids, moved = cell.column("id").to_numpy(), np.flatnonzero(part != np.arange(len(cell)))
            yield _edges([ids[part[moved]]], [ids[moved]], [np.full(len(moved), threshold)])

    return run


def _cells(rows: DataFrame, group: str, parts: int) -> DataFrame:
    """The vectors of each group in blocks, every two blocks in a cell of their own."""
    groups = rows.groupBy(group).agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    placed = rows.join(groups, group).withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return cells.select(F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
                        F.col("block").alias("side"), "id", "copies", "unit").repartition(parts, "cell").sortWithinPartitions("cell")


def _count_links(threshold: float):
    """Links between the two blocks of vectors in a cell, or within its only one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _runs(batches, "cell"):
            ids, copies = cell.column("id").to_numpy(), cell.column("copies").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(_linked(cell, threshold) @ copies)], ["id", "links"])

    return run


def embedding_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                         threshold: float = 0.93, neighbours: int = 10, rounds: int = 6, audited: int = 200,
                         recall: float = 0.99) -> DataFrame:
    """(id, n_links, component_id, kept) of every vector.

    Vectors of one label link at a cosine of ``threshold`` or more.  Null and zero
    vectors, vectors with null or non-finite values, and vectors without a label
    or an id link with nothing; so do vectors of different lengths.  Equal
    vectors are compared once.  Every row is a vector of its own, also where rows or
    ids repeat, and gives one row.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "embedding_links")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.col(label_col).cast("string").alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    comparable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    comparable = F.coalesce(comparable, F.lit(False))
    usable = rows.where(comparable).withColumn("label", F.concat_ws("/", F.size("vector").cast("string"), "label"))
    # Different vectors may share an id, so the search names them by their values.
    equal = scratch.save(usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                         .withColumn("key", F.xxhash64("label", "vector")))
    units = scratch.save(equal.select(F.col("key").alias("id"), "label", "copies", "vector").mapInArrow(
        _unit_vectors, "id long, label string, copies long, unit array<double>"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    sorted_by_signs = (units.mapInArrow(_signatures, "table int, signs int, id long, label string, unit array<double>")
                       .repartitionByRange(parts, "table", "label", "signs", "id").sortWithinPartitions("table", "label", "signs", "id"))
    found = sorted_by_signs.mapInArrow(_adjacent(neighbours), _EDGE)
    merged = None

    def graph(edges: DataFrame, width: int) -> DataFrame:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
        rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
        full = (F.col("cosine") >= threshold) & (F.col("rank") <= width)
        return scratch.save(both.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("rank", rank)
                            .where((F.col("rank") <= neighbours) | full).drop("rank"))

    def compare_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = {}
        for row in sample.to_pylist():
            asked.setdefault(row["label"], []).append((row["id"], row["unit"]))
        for batch in batches:
            labels = np.array(batch.column("label").to_pylist(), object)
            for label, queries in asked.items():
                at = np.flatnonzero(labels == label)
                if len(at):
                    near = np.array([u for _, u in queries]) @ _matrix(batch.column("unit").take(pa.array(at))).T
                    q, x = np.nonzero(near >= threshold)
                    yield _edges([np.array([i for i, _ in queries])[q]], [batch.column("id").to_numpy()[at[x]]], [near[q, x]])

    # Where links are rare, only a larger sample holds enough vectors that have any.
    while True:
        sample = units.orderBy(F.xxhash64("id")).limit(audited).toArrow()
        near_sample = scratch.save(units.mapInArrow(compare_sample, _EDGE).where("a <> b"))
        told = near_sample.select("a").distinct().count() >= _TELLING or len(sample) < audited
        if told or audited >= _MOST_AUDITED:
            break
        audited *= 8
    for turn in range(rounds if told else 0):
        edges = graph(found, neighbours << turn)
        merged = connected_components(edges.where(F.col("cosine") >= threshold).select("a", "b"), scratch)
        ends = near_sample.join(merged.select(F.col("node").alias("a"), F.col("component").alias("p")), "a", "left").join(
            merged.select(F.col("node").alias("b"), F.col("component").alias("q")), "b", "left")
        # Every sampled vector counts the same, however many links it has.
        met = ends.groupBy("a").agg(F.avg(F.coalesce(F.col("p") == F.col("q"), F.lit(False)).cast("double")).alias("met"))
        met = met.agg(F.avg("met")).first()[0]
        if turn and (met is None or met >= recall):
            break
        around = edges.select(F.col("a").alias("pivot"), F.col("b").alias("id")).unionAll(edges.select("a", "a").distinct().toDF("pivot", "id"))
        around = around.join(units.select("id", "unit"), "id").repartition(parts, "pivot").sortWithinPartitions("pivot")
        found = edges.unionAll(around.mapInArrow(_local_join(3), _EDGE))
    else:
        merged = connected_components(_cells(units, "label", parts).mapInArrow(_join_links(threshold), _EDGE).select("a", "b"), scratch)

    cells = _cells(merged.join(units, F.col("node") == F.col("id")), "component", parts)
    counted = cells.mapInArrow(_count_links(threshold), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    smallest = merged.join(equal, F.col("node") == F.col("key")).groupBy("component").agg(F.min("first").alias("smallest"))
    known = equal.join(counted, F.col("key") == F.col("id"), "left").join(merged.join(smallest, "component"), F.col("key") == F.col("node"), "left")
    known = known.select(F.col("label").alias("l"), F.col("vector").alias("v"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("smallest", "first").alias("component_id"))
    linked = usable.join(known, (F.col("label") == F.col("l")) & (F.col("vector") == F.col("v"))).select("id", "n_links", "component_id")
    alone = rows.where(~comparable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionAll(alone).select(F.col("id").alias(id_col), F.col("n_links").cast("long").alias("n_links"), "component_id",
                                         (F.col("component_id") == F.col("id")).alias("kept"))

"""Linking similar items that meet in inverted lists, without comparing all pairs.

A list's members are first compared with one leader, then with a neighbour in the
list, and linked items are merged.  Only members that are still apart are then
compared with each other.  A large group of near copies so costs few comparisons
per member, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.llm.components import connected_components
from churnwatch.llm.scratch import Scratch

_SLOTS = 1 << 20


def shared_lists(posted: DataFrame, details: DataFrame | None = None) -> DataFrame:
    """The rows (key, node, ...) of lists with two nodes or more, each with its list's ``lead``.

    The leader is the node with the smallest hash, so lists of similar items tend to share it.
    Where ``posted`` has a column ``short``, pairs need a short row of the item with the smaller
    ``size``: other lists and rows go, and the leader's row is short.  ``details`` has more
    columns per node, fetched for the remaining rows only.
    """
    group = Window.partitionBy("key")
    # Most keys have a single node.  Comparing plain numbers rules these out at the least cost.
    several = (posted.withColumn("low", F.min("node").over(group)).withColumn("high", F.max("node").over(group))
               .where("low <> high").drop("low", "high"))
    if details is not None:
        several = several.join(details, "node")
    rank = F.struct(F.xxhash64("node"), *[F.col(c) for c in several.columns if c != "key"])
    if "short" not in posted.columns:
        return several.withColumn("lead", F.min(rank).over(group))
    least = F.min(F.when(F.col("short"), F.col("size"))).over(group)
    several = several.withColumn("least", least).where("size >= least").drop("least")
    return several.withColumn("lead", F.min(F.when(F.col("short"), rank)).over(group))


def likely_in(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """Drop most rows whose key is not wanted, so that a following join moves few of them.

    Keys are compared by hash slot; at most 2^20 slot numbers are broadcast.
    """
    slots = wanted.select(F.pmod(F.xxhash64(wanted_key), F.lit(_SLOTS)).alias("slot")).distinct()
    return rows.join(F.broadcast(slots), F.pmod(F.xxhash64(key), F.lit(_SLOTS)) == F.col("slot"), "left_semi")


def merge_lists(lists: DataFrame, may_link: Column, compare: Callable[[DataFrame], DataFrame], scratch: Scratch,
                links: DataFrame | None = None, order: list[str] = ()) -> DataFrame:
    """(node, component) of all linked nodes.

    ``lists`` comes from ``shared_lists``; it is stored here, and removed once no longer read.  ``may_link`` rules out pairs by their
    columns, named with the endings ``_a`` and ``_b``; a pair that links must pass in
    one list at least.  ``order`` names columns whose neighbours in a list are the
    likeliest to link.  ``compare`` returns those pairs (a, b) that link.  ``links``
    are known beforehand.
    """
    columns = [c for c in lists.columns if c not in ("key", "lead")]
    lists = scratch.save(lists)

    def side(ending: str, source: str = "") -> list[Column]:
        return [F.col(source + c).alias(f"{c}_{ending}") for c in columns]

    def pairs(rows: DataFrame) -> DataFrame:
        chosen = rows.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
        return scratch.save(chosen.distinct())

    def with_links(rows: DataFrame, known: DataFrame | None) -> DataFrame:
        def make() -> DataFrame:
            found = compare(pairs(rows.where(may_link)))
            return found.unionAll(known) if known is not None else found

        return scratch.save_only(make)

    def still_apart(rows: DataFrame, links: DataFrame) -> DataFrame:
        """The lists with several components; a list of two nodes is done, as its leader met the other one."""
        def make() -> DataFrame:
            merged = connected_components(links, scratch)
            placed = rows.join(merged, "node", "left").select("key", *columns, F.coalesce("component", "node").alias("part"))
            ends = placed.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q"), F.count("*").alias("n"))
            return placed.join(ends.where("p <> q and n > 2").select("key"), "key")

        left = scratch.save_only(make)
        scratch.drop(rows)
        return left

    first = with_links(lists.where("lead.node <> node").select(*side("a", "lead."), *side("b")), links)
    apart = still_apart(lists, first)

    # Every list breaks ties in an order of its own, so a node meets another neighbour in each.
    columns.append("part")
    near = Window.partitionBy("key").orderBy(*order, F.xxhash64("key", "node"))
    beside = apart.withColumn("before", F.lag(F.struct(*columns)).over(near)).where("before.part <> part")
    second = with_links(beside.select(*side("a", "before."), *side("b")), first)
    scratch.drop(first)
    columns.pop()
    apart = still_apart(apart, second)

    columns.append("part")
    met = apart.select("key", *side("a")).join(apart.select("key", *side("b")), "key").where(
        (F.col("node_a") < F.col("node_b")) & (F.col("part_a") != F.col("part_b")))
    last = with_links(met, second)
    scratch.drop(apart)
    scratch.drop(second)
    merged = scratch.save_only(lambda: connected_components(last, scratch))
    scratch.drop(last)
    return merged

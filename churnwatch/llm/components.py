"""Connected components of a link table, by alternating star contractions.

Each step points every node at the smallest node it knows.  The number of steps
grows with the logarithm of a component's size, not with its diameter, and no
node's links are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.scratch import Scratch


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """Link the smaller ends of every node, and the node itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    lower = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).unionAll(lower).distinct()


def _point_larger_ends(links: DataFrame) -> DataFrame:
    """Link the larger ends of every node to the smallest node next to it."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) of every linked node; the component is its smallest node.

    ``links`` has two columns of one type, in any order and with repeats.
    Links from a node to itself and links with a null end are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    links = scratch.save(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    while True:
        moved = scratch.save(_point_larger_ends(_point_to_smallest(links)))
        scratch.drop(links)
        links = moved
        # Done once every node has one target and no target points on.
        ends = links.groupBy("a").agg(F.count("*").alias("n"), F.first("b").alias("b"))
        onward = links.select(F.col("b").alias("a")).distinct().join(ends, "a", "left_semi")
        if ends.where("n > 1").select("a").unionAll(onward).isEmpty():
            break
    tops = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(tops)

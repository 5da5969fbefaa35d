"""Similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold.  Every link forces a minimum overlap, which is used in two ways, by
the size of the set:

* small sets list all their subsets of the overlap's size: two sets with a
  subset in common are linked, and no text is compared;
* large sets scan inverted lists of n-grams.  A set posts only as many of its
  n-grams, rarest first, as make sure that linked sets meet in one list.
  A posting tells how many n-grams follow it.  The first that two sets have in
  common so bounds their overlap, and rules out sets that share but a passage.
  The others are compared exactly.

The size between the two is the one with the least estimated cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.lists import likely_in, merge_lists, shared_lists
from churnwatch.llm.scratch import Scratch
from churnwatch.llm.words import bounded, fold_case, hash_words, shingle_sets, text_buffer

_SLOTS = 1 << 22
_FREQUENT = 8  # sets that share an n-gram
_LARGEST_SUBSET_SIZE = 12
_LIST_COST = 30  # a posted n-gram with its sort and exact comparisons, in listed subsets


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    data, offsets = text_buffer(column)
    _, _, hashes, bounds = hash_words(fold_case(data), offsets)
    return shingle_sets(hashes, bounds, width)


def _fingerprint(members: np.ndarray) -> int:
    places = np.arange(1, 2 * len(members), 2, dtype=np.uint64)
    return int((members * places).sum().view(np.int64)) if len(members) else 0


def _summaries(width: int) -> Callable:
    """Per document the size and fingerprint of its set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sizes, nodes = [], []
            for members in _sets(batch.column(1), width):
                sizes.append(len(members))
                nodes.append(_fingerprint(members))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())], ["id", "size", "node"])

    return run


def _ngrams(width: int) -> Callable:
    """The n-grams of all sets; a set that repeats within a task counts once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in bounded(batches):
            found = []
            for members in _sets(batch.column(0), width):
                node = _fingerprint(members)
                if node not in seen:
                    seen.add(node)
                    found.append(members)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["key"])

    return run


def _ngram_ranks(texts: DataFrame, width: int, scratch: Scratch) -> np.ndarray:
    """A byte per slot of n-grams, higher where one is in many sets: 4 MB whatever the input.

    N-grams are counted over all texts.  The ranks set the order in which sets post
    their n-grams, and so the length of the lists, never the result.
    """
    counted = texts.mapInArrow(_ngrams(width), "key long").repartition("key").groupBy("key").count()
    slot = F.col("key").bitwiseAND(F.lit(_SLOTS - 1)).cast("int").alias("slot")
    frequent = counted.where(F.col("count") >= _FREQUENT).groupBy(slot).agg(F.log2(F.max("count")).cast("int").alias("rank"))
    ranks = np.zeros(_SLOTS, np.uint8)
    table = scratch.fetch(frequent)
    ranks[table["slot"].to_numpy()] = table["rank"].to_numpy()
    return ranks


def subset_limit(sizes: dict[int, int], percent: int) -> int:
    """The largest set size for which listing subsets costs less than scanning lists."""

    def listed(n: int) -> int:
        return sum(comb(n, k) for k in _subset_sizes(n, percent))

    def scanned(n: int) -> int:
        return _LIST_COST * (n - -(-percent * n // 100) + 1)

    costs = [0]
    for n in range(1, _LARGEST_SUBSET_SIZE + 1):
        costs.append(costs[-1] + sizes.get(n, 0) * (listed(n) - scanned(n)))
    return int(np.argmin(costs))


def _subset_sizes(n: int, percent: int) -> range:
    """The overlaps that links of a set of ``n`` members can need."""
    return range(-(-percent * n // 100), n + 1)


def _postings(width: int, percent: int, limit: int, ranks) -> Callable:
    from itertools import combinations

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = ranks.value
        seen: set[int] = set()
        for batch in bounded(batches):
            keys, subsets, nodes, sizes, rests = [], [], [], [], []
            for members in _sets(batch.column(0), width):
                n, node = len(members), _fingerprint(members)
                if not n or node in seen:
                    continue
                seen.add(node)
                parts = []
                if n <= limit:
                    for k in _subset_sizes(n, percent):
                        chosen = np.array(list(combinations(members, k)), np.uint64)
                        places = np.arange(1, 2 * k, 2, dtype=np.uint64)
                        parts.append((k, (chosen * places).sum(axis=1)))
                # Small sets that can link with a large one post n-grams too.
                if 100 * n > percent * limit:
                    ranked = members >> np.uint64(6) | order[members & np.uint64(_SLOTS - 1)].astype(np.uint64) << np.uint64(58)
                    count = n - -(-percent * n // 100) + 1
                    parts.append((0, np.sort(np.partition(ranked, count - 1)[:count])))
                for k, part in parts:
                    keys.append(part)
                    subsets.append(np.full(len(part), k, np.int32))
                    nodes.append(np.full(len(part), node, np.int64))
                    sizes.append(np.full(len(part), n, np.int64))
                    rests.append(n - np.arange(len(part)))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), *(
                    pa.array(np.concatenate(x)) for x in (subsets, nodes, sizes, rests))], ["key", "subset", "node", "size", "rest"])

    return run


def _with_fingerprints(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            nodes = [_fingerprint(members) for members in _sets(batch.column(0), width)]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), batch.column(0)], ["node", "text"])

    return run


def _compare(width: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            # A document is in many pairs; its set is made once a batch.
            nodes = pa.concat_arrays([batch.column(0), batch.column(1)]).to_numpy()
            _, first, place = np.unique(nodes, return_index=True, return_inverse=True)
            sets = list(_sets(pa.concat_arrays([batch.column(2), batch.column(3)]).take(pa.array(first)), width))
            linked = []
            for a, b in zip(*([sets[k] for k in half] for half in np.split(place, 2))):
                both = np.concatenate((a, b))
                both.sort()
                common = np.count_nonzero(both[1:] == both[:-1])
                linked.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked))

    return run


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                     percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    A set holds the distinct runs of ``width`` words, A-Z lower-cased; a text of
    fewer words has its whole sequence as its only member.  Sets link at a
    Jaccard similarity of ``percent`` hundredths or more.  ``component_id`` is
    the smallest id that links lead to, the document's own included.

    Null, empty and blank texts have an empty set and link with nothing.
    Repeated rows give a row each; an id must not stand for two texts.  A row without an id keeps its place; it can
    join documents but never names a component, so its component is null if no
    linked document has an id.  Sets are told apart by 64-bit fingerprints.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ngram_join")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = scratch.save(texts.mapInArrow(_summaries(width), "id long, size long, node long"))
    nodes = sets.where("size > 0").groupBy("node").agg(F.min("id").alias("first"))
    sizes = sets.where(F.col("size").between(1, _LARGEST_SUBSET_SIZE)).groupBy("size").count()
    limit = subset_limit({r["size"]: r["count"] for r in sizes.collect()}, percent)
    ranks = spark.sparkContext.broadcast(_ngram_ranks(texts.select("text"), width, scratch))

    posted = scratch.save(texts.select("text").mapInArrow(_postings(width, percent, limit, ranks),
                                                          "key long, subset int, node long, size long, rest long"))
    # Whatever links within a common subset links with the smallest set there.
    by_subset = posted.where("subset > 0")
    least = by_subset.groupBy("key", "subset").agg(F.min(F.struct("size", "node")).alias("least"))
    by_subset = by_subset.join(least, ["key", "subset"]).where(
        (F.col("subset") * (100 + percent) >= percent * (F.col("least.size") + F.col("size"))))

    def compare(pairs: DataFrame) -> DataFrame:
        ends = pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b")).distinct()
        chosen = scratch.save(ends.join(nodes, "node"))
        found = likely_in(texts, "id", chosen, "first").join(chosen, F.col("id") == F.col("first"))
        # Sets that occur only in rows without an id are found by their fingerprint.
        unnamed = texts.where("id is null").select("text").mapInArrow(_with_fingerprints(width), "node long, text string")
        unnamed = unnamed.join(chosen.where("first is null").select("node"), "node", "left_semi").dropDuplicates(["node"])
        found = scratch.save(found.select("node", "text").unionAll(unnamed))
        left, right = (found.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
        return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(
            _compare(width, percent), "a long, b long")

    # From the first n-gram that two sets share, they have in common what is left of either at most.
    enough_left = F.least("rest_a", "rest_b") * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b"))
    # The smaller set of a pair needs more left than it would for a partner of its own size.
    may_be_smaller = F.col("rest") * (100 + percent) >= 2 * percent * F.col("size")
    merged = merge_lists(shared_lists(posted.where("subset = 0").drop("subset").withColumn("short", may_be_smaller)),
                         enough_left, compare, scratch, links=by_subset.select(F.col("least.node").alias("a"), F.col("node").alias("b")))

    named = nodes.join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(names, "component").select("node", "component_id")
    return sets.join(named, "node", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))

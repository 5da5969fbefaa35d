"""How the sources of a language differ in their words, and by which words.

A term's share in a source depends only on how often it occurs there.  So the
terms of one count in one source are kept as a bitmap.  The intersection of two
sources' bitmaps counts the terms with that pair of shares, and one
multiplication gives their part of the divergence.  The terms that a source lacks
are the complement of all its bitmaps.  Bitmaps are 64 terms wide, and blocks of
terms are spread over the tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.llm.scratch import Scratch
from churnwatch.llm.words import bounded

_TERM = rb"[a-z\x80-\xff]+"
_COUNTED_AT_ONCE = 200_000
_BUCKETS = 128
_CELLS_AT_ONCE = 1 << 22


def _terms_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per group and term its occurrences and documents, summed as far as a task's memory allows."""
    term = re.compile(_TERM)

    def rows(counts: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (hits, docs) in counts.items():
            columns = [pa.array([lang] * len(hits), pa.string()), pa.array([source] * len(hits), pa.string()),
                       pa.array(list(hits), pa.binary()).cast(pa.string()), pa.array(list(hits.values()), pa.int64()),
                       pa.array([docs[t] for t in hits], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    counts: dict[tuple, tuple[Counter, Counter]] = {}
    for batch in bounded(batches):
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = term.findall(text.lower())
            if found:
                hits, docs = counts.setdefault((lang, source), (Counter(), Counter()))
                hits.update(found)
                docs.update(set(found))
        if sum(len(hits) for hits, _ in counts.values()) > _COUNTED_AT_ONCE:
            yield from rows(counts)
            counts = {}
    yield from rows(counts)


def _share(n: str, total: str, terms: str) -> Column:
    """1 plus the smoothed share of a term in billionths, rounded down."""
    return F.expr(f"1 + (cast(1000000000 as decimal(10,0)) * (cast({n} as decimal(20,0)) + 1)) div ({total} + {terms})")


def _joint_cells(terms: pa.Table) -> pa.Table:
    """Sums of the divergence of all pairs of groups over one bucket of terms.

    A row is a group's share of a term; rows without a term hold its share of the terms that it lacks.
    """
    group, term, total, share = (terms.column(c).to_numpy() for c in ("group", "term", "total", "share"))
    lacks = total == 0
    order = np.argsort(group[lacks])
    groups, rest = group[lacks][order], share[lacks][order]
    group, term, total, share = (x[~lacks] for x in (group, term, total, share))
    # Terms of similar frequency share a block, so that blocks have few different counts.
    order = np.lexsort((term, -total))
    group, term, share = np.searchsorted(groups, group[order]), term[order], share[order]
    place = np.cumsum(np.concatenate(([0], term[1:] != term[:-1]))) if len(term) else term
    block, bit = place >> 6, np.uint64(1) << (place & 63).astype(np.uint64)
    order = np.lexsort((share, group, block))
    block, group, share, bit = block[order], group[order], share[order], bit[order]
    changes = np.ones(len(block), bool)
    changes[1:] = (block[1:] != block[:-1]) | (group[1:] != group[:-1]) | (share[1:] != share[:-1])
    starts = np.flatnonzero(changes)
    bitmaps = np.bitwise_or.reduceat(bit, starts) if len(starts) else bit
    block, group, share = block[starts], group[starts], share[starts]

    sums = np.zeros((len(groups), len(groups)), np.int64)
    bounds = np.searchsorted(block, np.arange(block[-1] + 2 if len(block) else 1))
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        present = np.bitwise_or.reduce(bitmaps[lo:hi])
        absent = np.full(len(groups), present)
        np.bitwise_xor.at(absent, group[lo:hi], bitmaps[lo:hi])
        of = np.concatenate((group[lo:hi], np.arange(len(groups))))
        p = np.concatenate((share[lo:hi], rest))
        bits = np.concatenate((bitmaps[lo:hi], absent))
        step = max(1, _CELLS_AT_ONCE // len(bits))
        for at in range(0, len(bits), step):
            both = bits[at: at + step, None] & bits
            a, b = np.nonzero(both)
            terms_there = np.bitwise_count(both[a, b]).astype(np.int64)
            a += at
            np.add.at(sums, (of[a], of[b]), terms_there * ((p[a] - p[b]) ** 2 // p[b]))
    a, b = np.nonzero(sums)
    return pa.table({"a": groups[a], "b": groups[b], "value": sums[a, b]})


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): each source's distance to the others, and its telling terms.

    Terms are runs of ASCII letters and of characters beyond ASCII, A-Z
    lower-cased.  A language keeps the terms of ``min_docs`` of its documents or
    more.  A term's share p is (n + 1) / (N + V) in billionths, for n of the
    source's N occurrences of the language's V terms, rounded down, plus 1.  Two
    shares p and q diverge by (p - q)^2 / q, rounded down.

    In the part ``pair``, items are the other sources of the language, and the value sums
    all its terms, q being the other source's share.  In the part ``term``, items are the
    ``top_terms`` terms with the largest values among those that the source uses
    more than the language as a whole.  Ranks start at 1; ties go by item.

    Null texts, languages and sources count as empty ones.  A source without terms
    has its pairs.  Repeated rows count each time.  An empty table gives no rows.
    Terms are told apart by 64-bit fingerprints where sources are compared.
    """
    scratch = Scratch(docs.sparkSession, "divergence")
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = (texts.select("lang", "source", F.col("text").cast("binary").alias("text"))
               .mapInArrow(_terms_by_group, "lang string, source string, term string, n long, docs long")
               .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    everywhere = Window.partitionBy("lang", "term")
    kept = counted.select("lang", "source", "term", "n", F.sum("docs").over(everywhere).alias("docs"),
                          F.sum("n").over(everywhere).alias("total"), F.min("source").over(everywhere).alias("first"))
    kept = scratch.save(kept.where(F.col("docs") >= min_docs).drop("docs"))

    in_group = kept.groupBy("lang", "source").agg(F.sum("n").alias("n_group"), F.count(F.when(F.col("first") == F.col("source"), 1)).alias("firsts"))
    groups = texts.select("lang", "source").distinct().join(in_group, ["lang", "source"], "left").na.fill(0)
    in_lang = groups.groupBy("lang").agg(F.sum("n_group").alias("n_lang"), F.sum("firsts").alias("n_terms"))
    groups = scratch.save(groups.join(in_lang, "lang").withColumn("group", F.monotonically_increasing_id()).drop("firsts"))

    kept = kept.join(groups, ["lang", "source"]).withColumn("share", _share("n", "n_group", "n_terms"))
    bucket = F.pmod(F.xxhash64("term"), F.lit(_BUCKETS))
    used = kept.select("lang", bucket.alias("bucket"), "group", F.xxhash64("term").alias("term"), "total", "share")
    every_bucket = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_BUCKETS - 1).cast("long")))
    lacked = groups.where("n_terms > 0").select("lang", every_bucket.alias("bucket"), "group", F.lit(0).cast("long").alias("term"),
                                                F.lit(0).cast("long").alias("total"), _share("0", "n_group", "n_terms").alias("share"))
    sums = (used.unionAll(lacked).groupBy("lang", "bucket").applyInArrow(_joint_cells, "a long, b long, value long")
            .groupBy("a", "b").agg(F.sum("value").alias("value")))
    one, other = (groups.select("lang", F.col("source").alias(name), F.col("group").alias(g)) for name, g in (("source", "a"), ("item", "b")))
    pairs = one.join(other, "lang").where("a <> b").join(sums, ["a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    telling = kept.withColumn("q", _share("total", "n_lang", "n_terms")).where("share > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(share - q) * (share - q) div q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionAll(telling.withColumn("rank", rank).where(F.col("rank") <= top_terms))
